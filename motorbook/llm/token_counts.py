"""Count tokens without building the token sequence.

Most pre-tokens encode to a single token. Vocabulary membership doesn't guarantee this, since the
merges may segment the string differently, so each entry is verified once up front. A verified
string then counts as one token, and BPE only runs on the remaining pre-tokens.
"""

from __future__ import annotations

from functools import lru_cache, partial
from itertools import filterfalse

from pyspark.sql import DataFrame

from motorbook.llm.merges import MergeList, MergeStream
from motorbook.llm.rows import to_valid_text
from motorbook.llm.vocabulary import BoundedCache, Run, Vocabulary
from motorbook.llm.workers import with_computed_columns


@lru_cache(maxsize=2)
def whole_tokens(vocabulary: Vocabulary) -> frozenset[str]:
    """Return the vocabulary strings that encode to exactly one token when they occur as a pre-token."""
    strings = {
        content.decode(errors="ignore")
        for content in vocabulary.contents(word_end=b"").values()
    }
    return frozenset(
        string
        for string in strings
        if string and len(vocabulary.merges.encode(string.encode())) == 1
    )


def _count_bpe_tokens(merges: MergeList, pre_token: str) -> int:
    return len(merges.encode(pre_token.encode()))


class TokenCounter:
    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._whole = whole_tokens(vocabulary)
        self._merged = BoundedCache(partial(_count_bpe_tokens, vocabulary.merges))

    def count(self, text: str) -> int:
        return sum(map(self._count_run, self._vocabulary.runs(text)))

    def _count_run(self, run: Run) -> int:
        if isinstance(run, int):
            return 1
        if isinstance(run, list):
            to_merge = list(filterfalse(self._whole.__contains__, run))
            return (
                len(run) - len(to_merge) + sum(map(self._merged.__getitem__, to_merge))
            )
        stream = MergeStream(self._vocabulary.merges)
        return sum(len(stream.feed(part.encode(), is_final)) for part, is_final in run)


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, the token count of the full text, to ``docs``. Each special token counts as one.

    Null or empty text has zero tokens. Rows, including duplicates, are processed independently without
    a shuffle. Empty input returns no rows, and an existing ``n_tokens`` column is replaced.
    """
    spark = docs.sparkSession
    counter = spark.sparkContext.broadcast(
        TokenCounter(Vocabulary.load(spark, tokenizer_file))
    )

    def count_batch(texts):
        return {"n_tokens": list(map(counter.value.count, texts.to_pylist()))}

    return with_computed_columns(
        docs, to_valid_text(text), count_batch, "n_tokens bigint"
    )
