"""Varint encoding of integer sequences as binary packets, for shuffles where one row per value is too expensive.

Each byte holds seven bits of a value, least significant first, plus a continuation bit. Sorted keys
are delta-encoded after dropping the trailing zero bits common to all keys in the packet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Packets = pa.Array | pa.ChunkedArray

_VARINT_THRESHOLDS = np.uint64(1) << np.arange(7, 64, 7, dtype=np.uint64)


def pack(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Varint-encode non-negative integers, one packet per group. Groups begin at ``starts`` and must be non-empty."""
    values = values.astype(np.uint64, copy=False)
    offsets = np.concatenate(
        ([0], np.cumsum(np.searchsorted(_VARINT_THRESHOLDS, values, "right") + 1))
    )
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        data[positions], has_more = values.astype(np.uint8) | 128, values > 127
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    data[offsets[1:] - 1] &= 127
    packet_offsets = np.append(offsets[starts], len(data)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(starts),
        [None, pa.py_buffer(packet_offsets), pa.py_buffer(data)],
    )


def unpack(packets: Packets) -> tuple[np.ndarray, np.ndarray]:
    """Decode packets into a flat array of values and the start index of each packet's values."""
    data = np.frombuffer(b"".join(packets.to_pylist()), np.uint8)
    offsets = np.concatenate(([0], np.flatnonzero(data < 128) + 1))[:-1]
    values = (data[offsets] & 127).astype(np.uint64)
    pending = np.flatnonzero(data[offsets] > 127)
    byte_index = 1
    while len(pending):
        next_bytes = data[offsets[pending] + byte_index]
        values[pending] |= (next_bytes & 127).astype(np.uint64) << 7 * byte_index
        pending = pending[next_bytes > 127]
        byte_index = byte_index + 1
    sizes = pc.binary_length(packets).to_numpy()
    return values, np.searchsorted(offsets, np.cumsum(sizes) - sizes)


def pack_keys(keys: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Delta-encode and ``pack`` 64-bit keys, which must be in ascending order within each group."""
    set_bits = np.bitwise_or.reduceat(keys, starts) | np.uint64(1 << 63)
    shifts = np.bitwise_count(~set_bits & (set_bits - 1)).astype(np.uint64)
    shifted = keys >> np.repeat(shifts, np.diff(starts, append=len(keys)))
    deltas = np.diff(shifted, prepend=np.uint64(0))
    deltas[starts] = shifted[starts]
    return pack(np.insert(deltas, starts, shifts), starts + np.arange(len(starts)))


def unpack_keys(packets: Packets) -> tuple[np.ndarray, np.ndarray]:
    """Decode ``pack_keys`` output into a flat array of keys and the start index of each packet's keys."""
    values, header_indices = unpack(packets)
    deltas = np.delete(values, header_indices)
    starts = header_indices - np.arange(len(header_indices))
    keys = np.cumsum(deltas)
    sizes = np.diff(starts, append=len(deltas))
    keys -= np.repeat(keys[starts] - deltas[starts], sizes)
    return keys << np.repeat(values[header_indices], sizes), starts
