"""Round-trip and encoded-size tests for integer packing."""

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st

from motorbook.llm.packets import pack, pack_keys, unpack, unpack_keys
from motorbook.llm.words import mix64

NUMBERS = st.builds(
    lambda number, shift: number >> shift << shift,
    st.integers(0, 2**64 - 1),
    st.integers(0, 63),
)


@settings(deadline=None, database=None)
@given(st.lists(st.lists(NUMBERS, min_size=1).map(sorted)))
@example([[0], [0, 127, 128, 2**63, 2**64 - 1], [2**63], [5, 5]])
def test_packets_round_trip_in_any_order(runs):
    def flatten_with_offsets(sorted_runs):
        return [number for run in sorted_runs for number in run], np.cumsum(
            [0, *map(len, sorted_runs)]
        )[:-1].tolist()

    numbers, offsets = flatten_with_offsets(runs)
    for pack_fn, unpack_fn in ((pack, unpack), (pack_keys, unpack_keys)):
        packets = pack_fn(np.array(numbers, np.uint64), np.array(offsets, np.int64))
        assert tuple(
            part.tolist() for part in unpack_fn(packets[::-1])
        ) == flatten_with_offsets(runs[::-1])


def test_truncated_keys_pack_compactly():
    keys = np.unique(mix64(np.arange(2000, dtype=np.uint64)) >> 36 << 36)
    assert len(pack_keys(keys, np.array([0]))[0].as_py()) < 3.1 * len(keys)
