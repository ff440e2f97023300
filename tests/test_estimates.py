"""Tests that approximate queries stay within their documented error bounds."""

from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from motorbook.operators.bloom import probe_bloom_filter, write_bloom_filter
from motorbook.queries import estimates, rules_sql as sql
from motorbook.reports.estimates import build_claimant_sketches, estimate_claimants
from motorbook.sources.store import Store
from motorbook.sources.topics import FolderTopic
from motorbook.streaming.monitoring import CUSTOMER_COUNTERS, find_heavy_hitters
from tests.builders import (
    claim,
    drop_last_checkpoint_commits,
    messages,
    collect_sorted_rows,
)
from tests.comparing import assert_matches_sql, run_sql


@pytest.fixture(params=["medium", "awkward", "empty"])
def folder(request, warehouses):
    return warehouses[request.param]


def test_claimant_estimate_is_exact_at_low_cardinality(spark, folder):
    exact_sql = f"""
        SELECT branch, year(claim_date)::INT AS claim_year, count(*) AS claims, count(DISTINCT customer_id) AS customers
        FROM ({sql.VALID_CLAIMS}) GROUP BY CUBE (branch, claim_year) HAVING claims > 0"""
    assert_matches_sql(estimates.approx_claimants(spark, folder), folder, exact_sql)


def test_high_cardinality_claimant_estimate_is_accurate_and_independent_of_partitioning(
    spark,
):
    def estimate(num_partitions):
        valid_df = spark.range(400_000, numPartitions=num_partitions).selectExpr(
            "id DIV 2 AS customer_id",
            "string(id % 2) AS branch",
            "DATE '2024-01-01' AS claim_date",
        )
        return collect_sorted_rows(
            estimate_claimants(build_claimant_sketches(valid_df))
        )

    rows = estimate(2)
    assert [row[-1] for row in rows] == [pytest.approx(200_000, rel=0.03)] * 6
    assert rows == estimate(7)


def test_approx_quantiles_are_within_rank_error(spark, folder):
    premiums_by_group = defaultdict(list)
    for row in run_sql(folder, sql.RATED_POLICIES).to_pylist():
        premiums_by_group["region", str(row["region_code"])].append(
            row["final_premium"]
        )
        premiums_by_group["all", "None"].append(row["final_premium"])
    quantiles = estimates.approx_premium_quantiles(spark, folder).collect()
    assert len(quantiles) == 5 * len(premiums_by_group)
    for row in quantiles:
        premiums = premiums_by_group[row.scope, str(row.region_code)]
        assert row.policies == len(premiums) and row.premium in premiums
        assert (
            sum(premium < row.premium for premium in premiums)
            <= (row.pct + 0.5) / 100 * len(premiums) + 1
        )
        assert (
            sum(premium <= row.premium for premium in premiums)
            >= (row.pct - 0.5) / 100 * len(premiums) - 1
        )


def assert_heavy_hitters(result_df, exact_counts):
    total = exact_counts.total()
    reported = {row.customer_id: row for row in result_df.collect()}
    assert reported.keys() >= {
        customer_id
        for customer_id, count in exact_counts.items()
        if count >= 0.005 * total
    }
    for customer_id, row in reported.items():
        assert row.all_messages == total and exact_counts[customer_id] >= 0.004 * total
        assert abs(row.messages - exact_counts[customer_id]) <= 0.001 * total


def test_finds_all_heavy_hitters(spark, folder):
    customer_ids = run_sql(folder, sql.CLAIM_MESSAGES)["customer_id"].drop_null()
    assert_heavy_hitters(
        estimates.approx_heavy_customers(spark, folder),
        Counter(customer_ids.to_pylist()),
    )


def test_finds_heavy_hitters_across_runs_with_bounded_state(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    store = Store(spark, f"{tmp_path}/store")
    counts = Counter()
    for run, hot_keys in enumerate(
        [{-1: 54, -2: 18, -3: 13}, {-2: 18, -3: 13}, {-2: 18, -3: 13, -4: 54}]
    ):
        customers = [
            *Counter(hot_keys).elements(),
            *range(run * 3500, (run + 1) * 3500),
        ]
        records = [
            (offset, 0, claim("a", customer))
            for offset, customer in enumerate(customers, counts.total())
        ]
        topic.forward(messages(spark, *records), str(run))
        counts.update(customers)
        assert_heavy_hitters(find_heavy_hitters(topic, store), counts)
        assert store.read(CUSTOMER_COUNTERS).count() <= 2000
        drop_last_checkpoint_commits(tmp_path)


def test_customer_screen_has_no_false_negatives_and_few_false_positives(spark, folder):
    known_ids = set(run_sql(folder, "FROM policies")["id"].to_pylist())
    claim_counts = Counter(
        run_sql(folder, "FROM branch_claims")["customer_id"].drop_null().to_pylist()
    )
    rows = estimates.approx_known_customer_screen(spark, folder).collect()
    assert {row.customer_id: row.claim_rows for row in rows} == claim_counts
    matched_ids = {row.customer_id for row in rows if row.maybe_known}
    assert matched_ids >= claim_counts.keys() & known_ids
    assert (
        len(matched_ids - known_ids) <= 0.02 * len(claim_counts.keys() - known_ids) + 3
    )


def test_bloom_filter_uses_under_two_bytes_per_key(spark, tmp_path):
    path = f"{tmp_path}/filter"
    write_bloom_filter(spark.range(300_000), "id", path)
    assert sum(entry.stat().st_size for entry in Path(path).iterdir()) < 2 * 300_000
    probed_df = probe_bloom_filter(spark.range(-300_000, 300_000), "id", path, "found")
    (_, false_positives), (_, true_positives) = collect_sorted_rows(
        probed_df.filter("found").groupBy((col("id") >= 0).alias("member")).count()
    )
    assert true_positives == 300_000 and false_positives < 3_000
