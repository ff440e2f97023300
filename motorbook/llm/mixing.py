"""Weighted mixing of data sources using a low-discrepancy schedule.

Each source's documents are shuffled per epoch, concatenated and split into fixed-size token
blocks. The mix is a sequence of slots, each holding one block. Slot i maps to the point
(i * golden ratio) mod 1 and is assigned to the source whose cumulative weight interval contains
that point. A source's nth slot holds its nth block. As a result, every contiguous range of the
mix matches the target proportions to within a few blocks.

The golden ratio is approximated by a fraction whose denominator is the number of slots. This
spaces the points evenly, so each source gets exactly the number of slots its target requires.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from motorbook.functions.columns import array_literal, integer_divide
from motorbook.llm.rows import column, to_valid_text, unpack_rows, pack_rows
from motorbook.llm.words import WORD_PATTERN
from motorbook.operators.ordered import (
    GlobalRanking,
    with_window_measures,
    row_number_measure,
    running_sum,
)
from motorbook.operators.skew import LookupTable
from motorbook.scratch import materialize, materialize_with_metrics
from motorbook.session import run_concurrently

_MAX_STRIDE_CANDIDATES = 64
_MIN_CELL, _MAX_CELLS = 256, 1_000_000


def word_count(text: str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null text."""
    return regexp_count(to_valid_text(text), lit(WORD_PATTERN)).cast("bigint")


def cyclic_weights(
    docs: DataFrame, weights: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weights``, in code point order with nulls last."""
    sources = GlobalRanking(
        docs.select(column(source).alias("source")).distinct(),
        [asc_nulls_last("source")],
    )
    weight_index = ((col("place") - 1) % len(weights)).cast("int")
    return sources.with_place("place").select(
        "source", array_literal(weights, "double")[weight_index].alias("weight")
    )


def golden_ratio_stride(n_slots: int) -> int:
    """Return a stride near ``0.618 * n_slots`` that is coprime with ``n_slots``, so it visits every slot.

    The discrepancy of the resulting sequence is bounded by the sum of the continued fraction
    terms of ``stride / n_slots``, so the candidate with the smallest sum is chosen.
    """

    def sum_continued_fraction_terms(stride: int) -> int:
        total, dividend = 0, n_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal_stride = (math.isqrt(5 * n_slots**2) - n_slots) // 2
    candidates = range(
        max(1, ideal_stride - _MAX_STRIDE_CANDIDATES),
        min(n_slots, ideal_stride + _MAX_STRIDE_CANDIDATES),
    )
    coprime_strides = [
        stride for stride in candidates if math.gcd(stride, n_slots) == 1
    ]
    return min(
        coprime_strides,
        key=lambda stride: (
            sum_continued_fraction_terms(stride),
            abs(stride - ideal_stride),
        ),
        default=1,
    )


def _allocate_budget(sources: DataFrame, budget: float, max_repeats: float) -> Column:
    """Allocate the budget by weight, iteratively redistributing the excess from sources capped by ``max_repeats``."""
    cap = max_repeats * col("source_size")
    weight = col("weight")
    allocation, prev_n_capped = lit(0.0), None
    while True:
        is_capped = allocation >= cap
        n_capped, capped_tokens, uncapped_weight = sources.select(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or (
            prev_n_capped is not None and n_capped <= prev_n_capped
        ):
            return least(allocation, cap)
        allocation = (budget - (capped_tokens or 0.0)) * weight / uncapped_weight
        prev_n_capped = n_capped


def _assign_slots(sources: DataFrame, block_tokens: int) -> DataFrame:
    """Assign each ``slot`` a source and a ``block`` index within that source."""
    block_counts = sources.select(
        "source",
        integer_divide(col("quota") + block_tokens - 1, block_tokens).alias("blocks"),
    )
    intervals = with_window_measures(
        block_counts.filter(col("blocks") > 0),
        [],
        ["source"],
        upto=running_sum("blocks"),
    )
    intervals, metrics = materialize_with_metrics(intervals, slots=F.sum("blocks"))
    n_slots = metrics["slots"] or 0

    # Bin the points and source intervals to turn the range join into an equi-join.
    bin_size = max(_MIN_CELL, n_slots // _MAX_CELLS)
    lower_bound = col("upto") - col("blocks")
    bins = explode(
        sequence(
            integer_divide(lower_bound, bin_size),
            integer_divide(col("upto") - 1, bin_size),
        )
    )
    point = (
        col("slot").cast("decimal(19,0)")
        * golden_ratio_stride(n_slots)
        % max(n_slots, 1)
    ).cast("bigint")
    points = sources.sparkSession.range(n_slots).toDF("slot").withColumn("point", point)
    assignments = (
        points.withColumn("cell", integer_divide(col("point"), bin_size))
        .join(intervals.withColumn("cell", bins), "cell")
        .filter((col("point") >= lower_bound) & (col("point") < col("upto")))
    )
    ranked = with_window_measures(
        assignments.select("source", "slot"),
        ["source"],
        ["slot"],
        rank=row_number_measure(),
    )
    return ranked.select("source", "slot", (col("rank") - 1).alias("block"))


def _split_into_blocks(documents: DataFrame, block_tokens: int, seed: int) -> DataFrame:
    """Shuffle and concatenate each source's documents up to its quota, then split them at block boundaries."""
    epochs = sequence(lit(0), expr("int((quota - 1) div source_size)"))
    epoch_docs = (
        documents.filter((col("size") > 0) & (col("quota") > 0))
        .select(
            "source", "number", "id", "size", "quota", explode(epochs).alias("epoch")
        )
        .withColumn("lot", xxhash64(lit(seed), "epoch", "id", "size"))
    )
    docs_with_offsets = with_window_measures(
        epoch_docs, ["source"], ["epoch", "lot", "number"], end=running_sum("size")
    )
    doc_start = col("end") - col("size")
    doc_end = least("end", "quota")
    blocks = explode(
        sequence(
            integer_divide(doc_start, block_tokens),
            integer_divide(doc_end - 1, block_tokens),
        )
    )
    block_start = col("block") * block_tokens
    segment_start = greatest(doc_start, block_start)
    segment_end = least(doc_end, block_start + block_tokens)
    return (
        docs_with_offsets.filter(doc_start < doc_end)
        .withColumn("block", blocks)
        .withColumns(
            {
                "offset": segment_start - block_start,
                "start": segment_start - doc_start,
                "length": segment_end - segment_start,
            }
        )
        .withColumn("drawn", doc_end - doc_start)
    )


@dataclass(frozen=True)
class MixPlan:
    """A planned data mix. Output columns follow the original document columns and overwrite any of the same name."""

    _documents: DataFrame
    _sources: LookupTable
    _schedule: DataFrame

    def schedule(self) -> DataFrame:
        """Return the schedule for a data loader.

        Each row places ``length`` tokens of a document, beginning at ``start``, at ``offset`` in ``slot``.
        Slots are numbered consecutively from 0, and only the last slot of each source may be partially filled.
        """
        source = col("source.name").alias("source")
        doc_id = col("id").alias("doc_id")
        return self._schedule.select(
            "slot", "offset", source, doc_id, "epoch", "start", "length"
        )

    def accounts(self) -> DataFrame:
        """Return every document with its ``size``, ``source_size``, source ``target`` and sampled token count (``taken``)."""
        sampled_tokens = self._schedule.groupBy("number").agg(
            F.sum("length").alias("taken")
        )
        joined = self._sources.attach(self._documents).join(
            sampled_tokens, "number", "left"
        )
        metric_columns = {name: col(name) for name in ("size", "source_size", "target")}
        return unpack_rows(joined, **metric_columns, taken=zeroifnull("taken"))

    def documents(self) -> DataFrame:
        """Return whole documents in schedule order, one row per occurrence.

        A document that crosses its source's target is included if at least half of it fits.
        """
        occurrences = self._schedule.filter(
            (col("start") == 0) & (2 * col("drawn") >= col("size"))
        )
        positions = LookupTable(
            occurrences.groupBy("number").agg(
                collect_list(struct("slot", "offset")).alias("at")
            ),
            ["number"],
        )
        return unpack_rows(
            positions.attach(self._documents)
            .select("row", inline("at"))
            .orderBy("slot", "offset")
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_repeats: float = 1.0,
    block_tokens: int = 2048,
    seed: int = 0,
    size: Column | None = None,
    doc_id: str = "doc_id",
    source: str = "source",
) -> MixPlan:
    """Plan a weighted mix with a budget of ``budget_share`` times the total tokens in ``docs``.

    ``weights`` has ``source`` and ``weight`` columns. Each source and document is used at most
    ``max_repeats`` times (rounded up for documents). ``size`` is a document's token count and
    defaults to the word count of ``text``. Each source meets its target to the nearest token, and
    the mix is deterministic for a given seed.

    Null is treated as a regular source. Sources without a positive weight are excluded, and multiple
    weights for a source are summed. Null or empty texts have size 0 and are never sampled. Duplicate
    rows and IDs count as separate documents; those with the same ID, source and size are
    interchangeable. Documents longer than a block span multiple blocks. Empty input yields an empty mix.
    """
    if min(budget_share, max_repeats) < 0 or block_tokens < 1:
        raise ValueError(
            "the budget and the repeats can't be negative, and a block needs at least one token"
        )

    def to_null_safe_key(name: Column) -> Column:
        return struct(name.cast("string").alias("name"))

    size = greatest((word_count() if size is None else size).cast("bigint"), lit(0))
    id_columns = {"id": column(doc_id), "number": monotonically_increasing_id()}
    documents, metrics = materialize_with_metrics(
        pack_rows(
            docs, source=to_null_safe_key(column(source)), size=size, **id_columns
        ),
        tokens=F.sum("size"),
    )
    weights_by_source = weights.filter(col("weight") > 0).groupBy(
        to_null_safe_key(col("source")).alias("source")
    )
    source_sizes = materialize(
        documents.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(
            weights_by_source.agg(F.sum(col("weight").cast("double")).alias("weight")),
            "source",
            "left",
        )
        .fillna(0.0, "weight")
    )
    target = _allocate_budget(
        source_sizes, budget_share * (metrics["tokens"] or 0), float(max_repeats)
    )
    quota = least(
        F.round(target).cast("bigint"), floor(max_repeats * col("source_size"))
    )
    sources = LookupTable(
        source_sizes.withColumns({"target": target, "quota": quota}), ["source"]
    )

    slots, segments = run_concurrently(
        docs.sparkSession,
        lambda: _assign_slots(sources.table, block_tokens),
        lambda: _split_into_blocks(
            sources.attach(documents.drop("row")), block_tokens, seed
        ),
    )
    return MixPlan(documents, sources, segments.join(slots, ["source", "block"]))
