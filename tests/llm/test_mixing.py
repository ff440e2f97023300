"""Tests for source mixing: token targets against exact arithmetic, and even interleaving of sources."""

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from motorbook.llm import queries
from motorbook.llm.mixing import cyclic_weights, golden_ratio_stride, mix_sources
from tests.builders import collect_sorted_rows, table
from tests.llm.corpora import read_sample_rows, split_words

SIZES = [
    (key, "hot" if key % 2 else None if key % 10 == 0 else "cold", 10 + key % 37)
    for key in range(600)
]
SIZES += [(600, "tiny", 5), (601, "unweighted", 50), (602, "hot", 900)]
WEIGHTS = {"hot": 3, "cold": 1, None: 2, "tiny": 2}


def allocate_budget(sizes, weights, budget, max_repeats):
    """Allocate the budget by weight, redistributing the excess until no source exceeds its repeat cap."""
    capped = {}
    while True:
        uncapped = {name: weights.get(name, 0) for name in sizes if name not in capped}
        shares = {
            name: (budget - sum(capped.values())) * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: max_repeats * sizes[name]
            for name in uncapped
            if shares[name] > max_repeats * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def run_mix_sources(spark, partitions=1, seed=0):
    docs = table(
        spark, SIZES, "doc_id bigint, source string, tokens bigint"
    ).repartition(partitions)
    weights = table(spark, WEIGHTS.items(), "source string, weight int")
    return mix_sources(
        docs, weights, 1.5, 2, block_tokens=64, seed=seed, size=col("tokens")
    )


@pytest.fixture(scope="module")
def mix(spark):
    return run_mix_sources(spark)


def assert_meets_targets(allocations, sizes, weights):
    targets = allocate_budget(sizes, weights, Fraction(3, 2) * sizes.total(), 2)
    for name, target in targets.items():
        source_rows = [row for row in allocations if row.source == name]
        assert {row.source_size for row in source_rows} == {sizes[name]}
        assert [row.target for row in source_rows] == pytest.approx(
            [float(target)] * len(source_rows), rel=1e-12
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        full_epochs = target // sizes[name]
        assert all(
            full_epochs * row.size <= row.taken <= min(full_epochs + 1, 2) * row.size
            for row in source_rows
        )


def test_each_source_meets_token_target(mix):
    sizes = Counter()
    for _, source, size in SIZES:
        sizes[source] += size
    assert_meets_targets(mix.accounts().collect(), sizes, WEIGHTS)


def test_schedule_fills_slots_and_interleaves_sources_proportionally(mix):
    slot_sizes, source_by_slot = Counter(), {}
    for slot, offset, source, length in collect_sorted_rows(
        mix.schedule(), "slot", "offset", "source", "length"
    ):
        assert (
            offset == slot_sizes[slot]
            and source_by_slot.setdefault(slot, source) == source
        )
        slot_sizes[slot] += length
    assert list(slot_sizes) == list(range(len(slot_sizes))) and sum(
        size != 64 for size in slot_sizes.values()
    ) <= len(WEIGHTS)
    totals = Counter(source_by_slot.values())
    running_counts = Counter()
    for slot, source in source_by_slot.items():
        running_counts[source] += 1
        assert all(
            abs(running_counts[name] - total * (slot + 1) / len(slot_sizes)) < 4
            for name, total in totals.items()
        )


def test_complete_documents_follow_schedule_order(mix):
    scheduled_ids = [
        key
        for _, _, key in collect_sorted_rows(
            mix.schedule().filter("start = 0"), "slot", "offset", "doc_id"
        )
    ]
    output_ids = [row.doc_id for row in mix.documents().collect()]
    remaining = iter(scheduled_ids)
    assert all(key in remaining for key in output_ids) and len(scheduled_ids) - len(
        output_ids
    ) <= len(WEIGHTS)
    assert max(Counter(output_ids).values()) == 2 and 601 not in output_ids


def test_schedule_depends_on_seed_but_not_partitioning(spark, mix):
    schedule = collect_sorted_rows(mix.schedule())
    assert (
        collect_sorted_rows(run_mix_sources(spark, partitions=5).schedule())
        == schedule
        != collect_sorted_rows(run_mix_sources(spark, seed=1).schedule())
    )


def test_golden_ratio_stride_visits_every_slot():
    for num_slots in range(1, 400):
        stride = golden_ratio_stride(num_slots)
        assert (
            len({slot * stride % num_slots for slot in range(num_slots)}) == num_slots
        )
    assert golden_ratio_stride(10**12) / 10**12 == pytest.approx(0.6180339887)


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    names = ["Z", "a", "Ａ", "\U0001f697", None]
    weights = cyclic_weights(table(spark, zip(names * 2), "source string"), (3, 1, 2))
    assert dict(weights.collect()) == dict(zip(names, [3, 1, 2, 3, 1]))


def test_sample_corpus_mix_meets_targets(spark, corpus, corpus_texts):
    sizes = Counter()
    for row in read_sample_rows(corpus):
        sizes[row["source"]] += len(split_words(row["text"]))
    allocations = queries.source_mix(spark, corpus).collect()
    word_counts = {key: len(split_words(text)) for key, text in corpus_texts.items()}
    assert {row.doc_id: row.size for row in allocations} == word_counts
    assert_meets_targets(
        allocations,
        sizes,
        {name: (3, 1, 2)[i % 3] for i, name in enumerate(sorted(sizes))},
    )
