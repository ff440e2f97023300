"""An n-gram language model whose counts live in a log-frequency Bloom filter.

Tokens are a text's words, with A to Z in lower case, and one end token. Every n-gram of every
training text is counted; none is pruned. Probabilities are smoothed towards the next lower order:

    P(w | h) = (c(h w) + m(h) * P(w | h without its first word)) / (c(h) + m(h))
    P(w)     = (c(w) + 0.5) / (N + 0.5 * (V + 1))
    m(h)     = smoothing * (1 + c(h)) ** (log V / log N)

for N training tokens, V of them distinct. As in Witten-Bell smoothing, m(h) follows the number of
distinct words after h. That is estimated by Heaps' law, so the filter needs to hold only counts.

No n-gram can be more frequent than its parts, which corrects many of the filter's errors. The
words' true counts are kept too, for a baseline score and to rule out words that were never seen.

Words have 63-bit keys, in the lower half of the shards. The keys of longer n-grams, in the upper
half, keep only the bits that make a collision far rarer than an error of the filter. That is what
keeps the shuffles small.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from motorbook.llm.count_filter import (
    SHARD_SCHEMA,
    CountFilter,
    build_shard,
    expected_counts,
    assign_shards,
)
from motorbook.llm.packets import pack, pack_keys, unpack, unpack_keys
from motorbook.llm.rows import text_join_key, to_valid_text, unpack_rows, pack_rows
from motorbook.llm.words import TokenizedTexts, extend_hashes, run_start_mask, mix64
from motorbook.llm.workers import (
    with_computed_columns,
    ddl_to_arrow_schema,
    pieces,
    prepare_workers,
)
from motorbook.operators.skew import LookupTable
from motorbook.scratch import materialize_with_metrics, release

BROADCAST_LIMIT_BYTES = 192 * 1024 * 1024

_START, _END = np.uint64(1), np.uint64(2)
_TEXT_BYTES_PER_SHARD = 8 * 1024 * 1024
_LONGER = np.uint64(1 << 63)
_KEY_BITS_PER_SHARD = 28
_KEYS_HELD = 500_000
_MOST_TASKS = 100_000
_TEXT_BYTES_PER_BUNDLE = 8 * 1024 * 1024
_MODEL_BYTES_PER_DESK = 16 * 1024 * 1024
_BUNDLES_PER_DESK = 16
_LEVELS = 64
_SHARDS = f"{SHARD_SCHEMA}, tokens bigint"
_SCORES = "n_tokens bigint, n_known bigint, base_score double, score double"

# Maps sorted keys to their log-frequency levels and exact counts.
Probe = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
NgramCounts = tuple[np.ndarray, np.ndarray]


def _ngram_keys(
    texts: pa.Array, order: int, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the key of the n-gram ending at each token, for each order, and each text's start offset."""
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    ends = np.cumsum(words.counts)
    tokens = np.insert(words.hashes, ends, _END)
    text_starts = ends - words.counts + np.arange(len(ends))
    hashes = [mix64(tokens)]
    for _ in range(1, order):
        contexts = np.roll(hashes[-1], 1)
        contexts[text_starts] = _START
        hashes.append(mix64(extend_hashes(contexts, hashes[-1])))
    unused_bits = 64 - n_shards.bit_length() - _KEY_BITS_PER_SHARD
    return (
        np.stack(
            [
                hashes[0] >> 1,
                *(h >> unused_bits << unused_bits | _LONGER for h in hashes[1:]),
            ]
        ),
        text_starts,
    )


@dataclass(frozen=True)
class Estimator:
    """Converts n-gram counts into smoothed probabilities."""

    order: int
    shards: int
    smoothing: float
    texts: int
    tokens: int
    distinct_tokens: int

    def score(self, texts: pa.Array, probe: Probe) -> dict[str, np.ndarray]:
        keys, text_starts = _ngram_keys(texts, self.order, self.shards)
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        levels, exact_counts = probe(unique_keys)
        (lower_counts, *higher_counts), unigram_counts = (
            expected_counts(levels)[inverse],
            exact_counts[inverse[0]],
        )
        lower_counts[unigram_counts == 0] = 0
        total_mass = self.tokens + 0.5 * (self.distinct_tokens + 1)
        probs = np.minimum((lower_counts + 0.5) / total_mass, 1)
        heaps_exponent = math.log(max(self.distinct_tokens, 1)) / math.log(
            max(self.tokens, 2)
        )
        for counts in higher_counts:
            context_counts = np.roll(lower_counts, 1)
            context_counts[text_starts] = self.texts
            lower_counts = np.minimum(counts, np.minimum(context_counts, lower_counts))
            backoff_mass = self.smoothing * (1 + context_counts) ** heaps_exponent
            probs = (lower_counts + backoff_mass * probs) / (
                context_counts + backoff_mass
            )
        return {
            "n_tokens": np.diff(text_starts, append=len(unigram_counts)),
            "n_known": np.add.reduceat(unigram_counts > 0, text_starts, dtype=np.int64),
            "base_score": np.add.reduceat(
                np.log10((unigram_counts + 0.5) / total_mass), text_starts
            ),
            "score": np.add.reduceat(np.log10(probs), text_starts),
        }


@dataclass(frozen=True)
class LanguageModel:
    """A fitted n-gram model. ``table`` has one row per non-empty filter shard."""

    estimator: Estimator
    table: DataFrame
    filter_bytes: int

    @property
    def shards(self) -> int:
        return self.estimator.shards

    @property
    def size(self) -> int:
        """Size in bytes of the filter and the exact unigram counts."""
        return self.filter_bytes + 16 * (self.estimator.distinct_tokens + self.shards)


def _find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value and start index of each run of equal values."""
    starts = np.flatnonzero(run_start_mask(sorted_values))
    return sorted_values[starts], starts


def _merge_counts(partial_counts: list[NgramCounts]) -> NgramCounts:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    sort_indices = np.argsort(keys, kind="stable")
    keys, starts = _find_runs(keys[sort_indices])
    return keys, np.add.reduceat(counts[sort_indices], starts)


def _count_ngrams(
    texts: Iterable[pa.Array], order: int, n_shards: int
) -> Iterator[NgramCounts]:
    """Yield partial n-gram counts per order. A buffer is flushed early only if still nearly full after merging."""
    buffers: list[list[NgramCounts]] = [[] for _ in range(order)]
    for chunk in chain.from_iterable(map(pieces, texts)):
        for keys, buffer in zip(_ngram_keys(chunk, order, n_shards)[0], buffers):
            buffer.append(np.unique(keys, return_counts=True))
            if sum(len(counts) for _, counts in buffer) >= _KEYS_HELD:
                buffer[:] = [_merge_counts(buffer)]
                if 4 * len(buffer[0][0]) >= 3 * _KEYS_HELD:
                    yield buffer.pop()
    yield from map(_merge_counts, filter(None, buffers))


def fit_language_model(
    docs: DataFrame, order: int = 2, smoothing: float = 4.0, text: str = "text"
) -> LanguageModel:
    """Fit a model by counting the n-grams up to ``order`` in every full text and storing them in a filter.

    Counts are pre-aggregated map-side before the shuffle, so frequent words don't become hot keys.
    A null or empty text contributes only the end token, and duplicate rows are counted each time.
    A model fitted on empty input assigns probability 1 to every token.
    """
    if order < 1 or smoothing <= 0:
        raise ValueError("the order and the smoothing must be positive")
    prepare_workers(docs.sparkSession)
    texts = docs.select(to_valid_text(text).alias("text"))
    n_texts, n_bytes = texts.select(count("*"), F.sum(octet_length("text") + 1)).first()
    n_shards = 2 * max(1, math.ceil(order * (n_bytes or 0) / _TEXT_BYTES_PER_SHARD))
    schema = ddl_to_arrow_schema(_SHARDS)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in _count_ngrams(
            (batch["text"] for batch in batches), order, n_shards
        ):
            shard_ids, starts = _find_runs(
                assign_shards(keys, n_shards).astype(np.int32)
            )
            yield pa.record_batch(
                {
                    "shard": shard_ids,
                    "keys": pack_keys(keys, starts),
                    "counts": pack(counts, starts),
                }
            )

    def aggregate_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keys = np.empty(0, np.uint64)
        counts = np.empty(0, np.int64)
        for batch in batches:
            batch_counts = unpack_keys(batch["keys"])[0], unpack(batch["counts"])[
                0
            ].astype(np.int64)
            keys, counts = _merge_counts([(keys, counts), batch_counts])
        is_unigram = keys < _LONGER
        row = build_shard(key[0].as_py(), keys, counts, is_unigram) | {
            "tokens": int(counts[is_unigram].sum())
        }
        yield pa.RecordBatch.from_pylist([row], schema)

    table, metrics = materialize_with_metrics(
        texts.mapInArrow(count_partition, "shard int, keys binary, counts binary")
        .repartitionById(min(n_shards // 2, _MOST_TASKS), "shard")
        .groupBy("shard")
        .applyInArrow(aggregate_shard, _SHARDS),
        tokens=F.sum("tokens"),
        key_bytes=F.sum(length("exact_keys")),
        filter_bytes=F.sum(length("cells")),
    )
    n_tokens = metrics["tokens"] or 0
    vocab_size = (metrics["key_bytes"] or 0) // 8
    estimator = Estimator(order, n_shards, smoothing, n_texts, n_tokens, vocab_size)
    return LanguageModel(estimator, table, metrics["filter_bytes"] or 0)


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score`` and ``score`` columns to ``docs``.

    ``score`` is the model's log10 probability of the full text, and ``base_score`` is the same using
    only exact unigram counts. ``n_known`` is the number of tokens seen in training.

    A model of at most ``broadcast_limit`` bytes is broadcast to avoid a shuffle. For larger models,
    the lookup keys are shuffled to the shards instead; the scores are identical.

    A null or empty text is scored as just the end token. Rows are scored independently, including
    duplicates. Empty input gives empty output, and existing columns with the output names are overwritten.
    """
    if model.size > broadcast_limit:
        return _score_with_sharded_model(docs, model, text)
    rows = model.table.toLocalIterator()
    estimator = model.estimator
    filter_bc = docs.sparkSession.sparkContext.broadcast(
        CountFilter.of(rows, model.shards, model.filter_bytes)
    )

    def score_batch(texts: pa.Array):
        return estimator.score(
            texts,
            lambda keys: (filter_bc.value.levels(keys), filter_bc.value.exact(keys)),
        )

    return with_computed_columns(docs, to_valid_text(text), score_batch, _SCORES)


def _score_with_sharded_model(
    docs: DataFrame, model: LanguageModel, text: str
) -> DataFrame:
    """Score texts in bundles, shuffling each bundle's distinct keys to their shards for lookup.

    Lookup partitions (the ``desk`` column) cover ascending key ranges, so responses sorted by partition
    align with the bundle's sorted keys. The keys therefore don't need to be shuffled back.
    """
    prepare_workers(docs.sparkSession)
    estimator = model.estimator
    output_ddl = f"key binary, {_SCORES}"
    schema = ddl_to_arrow_schema(output_ddl)
    bundles, n_bundles = _build_bundles(
        docs.select(text_join_key(text).alias("key"), to_valid_text(text).alias("text"))
    )

    def score_bundle(bundle: pa.Table, responses: pa.Table) -> pa.Table:
        texts = _deserialize_bundle(bundle["content"][0])
        keys, (encoded_counts, _) = _distinct_keys(texts, estimator), unpack(
            responses.sort_by("desk")["answers"]
        )

        def probe(query_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            counts, levels = np.divmod(
                encoded_counts[np.searchsorted(keys, query_keys)], _LEVELS
            )
            return levels, counts

        scores = [
            pa.table(estimator.score(chunk, probe))
            for chunk in _iter_text_chunks(texts)
        ]
        return pa.table(
            [texts["key"], *pa.concat_tables(scores).columns], schema=schema
        )

    responses = _lookup_counts(bundles, n_bundles, model)
    scores = (
        bundles.groupBy("bundle")
        .cogroup(responses.groupBy("bundle"))
        .applyInArrow(score_bundle, output_ddl)
    )
    score_lookup = LookupTable(scores.dropDuplicates(["key"]), ["key"])
    release(bundles)
    return unpack_rows(
        score_lookup.attach(pack_rows(docs, key=text_join_key(text))),
        **{name: col(name) for name in schema.names[1:]},
    )


def _build_bundles(texts: DataFrame) -> tuple[DataFrame, int]:
    """Pack rows into bundles (a ``bundle`` id and compressed ``content``) and return them with their count.

    A bundle exceeds the target size by at most one chunk. Bundles are materialized so that a retried
    task reads the same texts that the lookup responses were computed for.
    """
    target_bytes = _TEXT_BYTES_PER_BUNDLE

    def serialize_bundle(chunks: list[pa.RecordBatch]) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, chunks[0].schema, options=options) as stream:
            stream.write_table(pa.Table.from_batches(chunks))
        return pa.record_batch({"content": [sink.getvalue().to_pybytes()]})

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for chunk in chain.from_iterable(map(pieces, batches)):
            buffer.append(chunk)
            if (buffer_bytes := buffer_bytes + chunk.nbytes) >= target_bytes:
                yield serialize_bundle(buffer)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield serialize_bundle(buffer)

    bundles = texts.mapInArrow(bundle_partition, "content binary").withColumn(
        "bundle", monotonically_increasing_id()
    )
    table, metrics = materialize_with_metrics(bundles, bundles=count("*"))
    return table, metrics["bundles"]


def _deserialize_bundle(content: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(
        content.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _iter_text_chunks(texts: pa.Table) -> Iterator[pa.Array]:
    return chain.from_iterable(map(pieces, texts["text"].chunks))


def _distinct_keys(texts: pa.Table, estimator: Estimator) -> np.ndarray:
    chunk_keys = (
        _ngram_keys(chunk, estimator.order, estimator.shards)[0].ravel()
        for chunk in _iter_text_chunks(texts)
    )
    keys = np.concatenate(list(chunk_keys))
    keys.sort()
    return keys[run_start_mask(keys)]


def _split_by_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        partition_ids, starts = _find_runs(batch["desk"].to_numpy())
        yield from zip(
            partition_ids.tolist(),
            (batch[start:end] for start, end in pairwise([*starts, len(batch)])),
        )


def _lookup_counts(
    bundles: DataFrame, n_bundles: int, model: LanguageModel
) -> DataFrame:
    """Return each requested key's level and exact count, encoded as one integer, per bundle and lookup partition.

    A lookup partition (``desk``) holds a size-bounded range of model shards. With many bundles, each
    range is replicated across several partitions so that per-task load doesn't grow with the corpus.
    """
    estimator = model.estimator
    n_shards = model.shards
    shards_per_range = max(
        1, min(n_shards, n_shards * _MODEL_BYTES_PER_DESK // model.size)
    )
    n_ranges = math.ceil(n_shards / shards_per_range)
    n_replicas = max(1, math.ceil(n_bundles / (n_ranges * _BUNDLES_PER_DESK)))

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle_id, replica, content in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            keys = _distinct_keys(_deserialize_bundle(content), estimator)
            partition_ids, starts = _find_runs(
                assign_shards(keys, n_shards) // shards_per_range * n_replicas
                + replica.as_py()
            )
            bundle_ids = pa.repeat(bundle_id, len(partition_ids))
            yield pa.record_batch(
                {
                    "desk": partition_ids,
                    "bundle": bundle_ids,
                    "keys": pack_keys(keys, starts),
                }
            )

    def serve_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Load each lookup partition's shards, which sort first, then stream its requests against them."""
        for partition_id, group in groupby(_split_by_partition(batches), itemgetter(0)):
            first_shard, shard_rows, count_filter = (
                partition_id // n_replicas * shards_per_range,
                [],
                None,
            )
            for _, rows in group:
                n_shard_rows = rows["bundle"].null_count
                shard_rows += rows[:n_shard_rows].to_pylist()
                for requests in pieces(
                    rows[n_shard_rows:].select(["desk", "bundle", "keys"])
                ):
                    if count_filter is None:
                        cell_bytes = sum(len(row["cells"]) for row in shard_rows)
                        count_filter = CountFilter.of(
                            shard_rows,
                            n_shards,
                            cell_bytes,
                            range(first_shard, first_shard + shards_per_range),
                        )
                    keys, starts = unpack_keys(requests["keys"])
                    responses = pack(
                        count_filter.levels(keys) + _LEVELS * count_filter.exact(keys),
                        starts,
                    )
                    yield requests.select(["desk", "bundle"]).append_column(
                        "answers", responses
                    )

    first_partition = expr(f"shard div {shards_per_range}") * n_replicas
    replicated_shards = model.table.withColumn(
        "desk", explode(sequence(first_partition, first_partition + (n_replicas - 1)))
    )
    return (
        bundles.select(
            "bundle", pmod(xxhash64("bundle"), lit(n_replicas)).alias("copy"), "content"
        )
        .mapInArrow(build_requests, "desk bigint, bundle bigint, keys binary")
        .unionByName(replicated_shards, allowMissingColumns=True)
        .repartitionById(
            min(n_ranges * n_replicas, _MOST_TASKS), col("desk").cast("int")
        )
        .sortWithinPartitions("desk", asc_nulls_first("bundle"))
        .mapInArrow(serve_requests, "desk bigint, bundle bigint, answers binary")
    )
