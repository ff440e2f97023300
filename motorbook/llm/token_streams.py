"""BPE encoding and decoding with streaming transducers.

Apart from the input and output, both directions keep a constant amount of state, so running time is
linear in the text length, even for a single very long word.

Rows, including duplicates, are processed independently without a shuffle. Null text is treated as
empty, empty input returns no rows, and result columns replace existing columns of the same name.
"""

from __future__ import annotations

import codecs
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, coalesce

from motorbook.llm.merges import MergeList, MergeStream
from motorbook.llm.rows import column, to_valid_text
from motorbook.llm.vocabulary import BoundedCache, Vocabulary
from motorbook.llm.workers import with_computed_columns

_ID_BATCH_SIZE = 4096


def _pack_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def _encode_pre_token(merges: MergeList, pre_token: str) -> bytes:
    return _pack_ids(merges.encode(pre_token.encode()))


class Encoder:
    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._merged = BoundedCache(partial(_encode_pre_token, vocabulary.merges))

    def stream(self, text: str) -> Iterator[bytes]:
        """Yield token ids as packed 32-bit integers as soon as later input can no longer change them."""
        for run in self._vocabulary.runs(text):
            if isinstance(run, int):
                yield _pack_ids([run])
            elif isinstance(run, list):
                yield b"".join(map(self._merged.__getitem__, run))
            else:
                stream = MergeStream(self._vocabulary.merges)
                yield from (
                    _pack_ids(stream.feed(part.encode(), is_final))
                    for part, is_final in run
                )

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(self.stream(text)), np.int32)


class Decoder:
    """Decodes token ids to bytes and then text, buffering only an incomplete character between batches.

    If the tokenizer file defines no decoder, the output is the raw token strings joined by spaces.
    ``readable`` overrides this and returns the text that the tokens represent. Unknown ids are
    skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def __init__(self, vocabulary: Vocabulary, readable: bool = False):
        if readable or vocabulary.has_decoder:
            self._contents = vocabulary.contents(word_end=b" ")
            self._separator = b""
        else:
            self._separator = b" "
            self._contents = {
                token_id: b" " + token.encode()
                for token_id, token in vocabulary.spellings.items()
            }

    def stream(self, batches: Iterable[Sequence[int]]) -> Iterator[str]:
        """Yield the newly decoded text after each batch of token ids."""
        pending, prefix_to_strip = b"", self._separator
        for ids in batches:
            data = pending + b"".join(map(self._contents.get, ids, repeat(b"")))
            if data:
                data = data.removeprefix(prefix_to_strip)
                prefix_to_strip = b""
            text, consumed = codecs.utf_8_decode(data, "replace", False)
            pending = data[consumed:]
            yield text
        yield pending.decode(errors="replace")

    def decode(self, ids: np.ndarray) -> str:
        return "".join(
            self.stream(
                ids[i : i + _ID_BATCH_SIZE].tolist()
                for i in range(0, len(ids), _ID_BATCH_SIZE)
            )
        )


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Add the full text's ``token_ids`` to ``docs``. Special tokens in the text are encoded, but none are inserted."""
    spark = docs.sparkSession
    encoder = spark.sparkContext.broadcast(
        Encoder(Vocabulary.load(spark, tokenizer_file))
    )

    def encode_batch(texts: pa.Array):
        return {"token_ids": list(map(encoder.value.encode, texts.to_pylist()))}

    return with_computed_columns(
        docs, to_valid_text(text), encode_batch, "token_ids array<int>"
    )


def decode_tokens(
    rows: DataFrame, tokenizer_file: str, ids: str = "token_ids", readable: bool = False
) -> DataFrame:
    """Decode token ids into a ``decoded`` text column. Null arrays are treated as empty, and null ids are skipped."""
    spark = rows.sparkSession
    decoder = spark.sparkContext.broadcast(
        Decoder(Vocabulary.load(spark, tokenizer_file), readable)
    )

    def decode_batch(id_lists: pa.Array):
        return {
            "decoded": list(
                map(decoder.value.decode, id_lists.to_numpy(zero_copy_only=False))
            )
        }

    return with_computed_columns(
        rows,
        array_compact(coalesce(column(ids), F.array())),
        decode_batch,
        "decoded string",
    )


def encode_and_decode(
    docs: DataFrame, tokenizer_file: str, text: str = "text", readable: bool = False
) -> DataFrame:
    """Add ``token_ids`` and their ``decoded`` text to ``docs`` in a single pass through the Python workers."""
    spark = docs.sparkSession
    vocabulary = Vocabulary.load(spark, tokenizer_file)
    transducers = spark.sparkContext.broadcast(
        (Encoder(vocabulary), Decoder(vocabulary, readable))
    )

    def round_trip_batch(texts: pa.Array):
        encoder, decoder = transducers.value
        ids = list(map(encoder.encode, texts.to_pylist()))
        return {"token_ids": ids, "decoded": list(map(decoder.decode, ids))}

    return with_computed_columns(
        docs,
        to_valid_text(text),
        round_trip_batch,
        "token_ids array<int>, decoded string",
    )
