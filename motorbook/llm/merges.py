"""Byte-pair encoding (BPE) merges implemented as a streaming transducer.

Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023), show that a fixed lookahead
is sufficient.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise, repeat


class MergeList:
    """BPE merge rules as (left, right, result) token IDs, highest priority first.

    ``inner`` and ``final`` map each byte to its token ID inside and at the end of a pre-token, respectively.
    """

    def __init__(
        self,
        merges: Sequence[tuple[int, int, int]],
        inner: Sequence[int],
        final: Sequence[int],
    ):
        self.inner, self.final = inner, final
        self.widths = dict.fromkeys([*inner, *final], 1)
        for left, right, result in merges:
            if (
                left not in self.widths
                or right not in self.widths
                or result in self.widths
            ):
                raise ValueError(
                    "every merge must make a new token out of earlier ones"
                )
            self.widths[result] = self.widths[left] + self.widths[right]
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._results = [result for _, _, result in merges]
        self.lookahead = self._sufficient_lookahead(merges)

    def _sufficient_lookahead(self, merges: Sequence[tuple[int, int, int]]) -> int:
        """Return an upper bound on the number of trailing bytes that future input can retokenize.

        A token is unstable if it could merge with an unstable token on its right. Merges are applied
        in order, so instability propagates along merges of increasing rank. Iterating in reverse,
        ``reach`` tracks how far it can still propagate from a token or any token that extends it.
        """
        reach: dict[int, int] = defaultdict(int)
        for left, right, result in reversed(merges):
            reach[left] = max(reach[left], reach[result])
            reach[right] = max(reach[right], self.widths[left] + reach[left])
        return max(reach.values(), default=0)

    def encode(self, pre_token: bytes) -> list[int]:
        return MergeStream(self).feed(pre_token, ends=True)

    def apply(self, tokens: list[int]) -> list[int]:
        """Merge ``tokens`` in place, highest-priority pair first and leftmost on ties."""
        get_rank = self._ranks.get
        results = self._results
        no_merge_rank = len(self._results)
        ranks = list(map(get_rank, pairwise(tokens), repeat(no_merge_rank)))
        while ranks and (min_rank := min(ranks)) < no_merge_rank:
            pos = ranks.index(min_rank)
            tokens[pos] = result = results[min_rank]
            del tokens[pos + 1], ranks[pos]
            if pos:
                ranks[pos - 1] = get_rank((tokens[pos - 1], result), no_merge_rank)
            if pos < len(ranks):
                ranks[pos] = get_rank((result, tokens[pos + 1]), no_merge_rank)
        return tokens


class MergeStream:
    """Incremental encoder from pre-token bytes to token IDs.

    The only state is ``pending``, a buffer of bytes whose tokens could still change. It holds at
    most ``2 * lookahead + 2`` bytes, regardless of the pre-token's length.
    """

    def __init__(self, merges: MergeList):
        self._merges = merges
        self.pending = b""

    def feed(self, data: bytes, ends: bool) -> list[int]:
        """Consume ``data`` and return the newly stable tokens, or all remaining tokens if the pre-token ``ends`` here."""
        merges, data, pos, stable_tokens = self._merges, self.pending + data, 0, []
        window_size = 2 * merges.lookahead + 2
        while len(data) - pos > window_size:
            stable_end = pos + window_size - merges.lookahead
            for token in merges.apply(
                [merges.inner[byte] for byte in data[pos : pos + window_size]]
            ):
                if pos + merges.widths[token] > stable_end:
                    break
                stable_tokens.append(token)
                pos += merges.widths[token]
        self.pending = b"" if ends else data[pos:]
        if ends and data:
            stable_tokens += merges.apply(
                [*map(merges.inner.__getitem__, data[pos:-1]), merges.final[data[-1]]]
            )
        return stable_tokens
