"""Check that skew-resistant operators match their standard equivalents and produce the expected query plans."""

import random
import re
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lag,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from motorbook import scratch
from motorbook.errors import MissingSettingError
from motorbook.files import Files
from motorbook.operators import skew
from motorbook.operators.components import connected_components
from motorbook.operators.ordered import (
    GlobalRanking,
    with_window_measures,
    row_number_measure,
    lag_measure,
    running_max,
    running_sum,
)
from motorbook.queries import claims, cleaning, rating
from motorbook.schemas import CLAIM, POLICY
from motorbook.session import run_concurrently
from tests.builders import claim, policy, collect_sorted_rows, table
from tests.comparing import assert_matches_sql, assert_rows_equal


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 7 and some keys are null."""
    key = when(col("id") % 2 == 0, 7).when(col("id") % 11 != 0, col("id") % 500)
    return spark.range(6000, numPartitions=12).withColumns(
        {"key": key, "amount": F.hash("id") % 100}
    )


@pytest.fixture(scope="module")
def fleet_book(spark, tmp_path_factory):
    """Write about 10,000 synthetic claims (20% from customer 7) with duplicates, nulls and unknown customers."""
    rng = random.Random(5)
    folder = tmp_path_factory.mktemp("fleet")

    def make_random_claim(claim_id):
        return claim(
            str(claim_id),
            7 if rng.random() < 0.2 else rng.randrange(500),
            rng.randrange(-1, 40),
            claim_date=date(2023, 10, 1) + timedelta(days=rng.randrange(180)),
            claim_status=rng.choice(
                ["Approved", "Rejected", "Pending", "approved", ""]
            ),
            branch=rng.choice(["Chennai", "chennai", "Mumbai", ""]),
        )

    claim_rows = [
        make_random_claim(claim_id) for claim_id in [*range(10_000), *range(200)]
    ]
    claim_rows += claim_rows[150:250] + [
        make_random_claim(f"no {name}") | {name: None} for name in CLAIM.names
    ]
    table(spark, claim_rows, f"{CLAIM.schema}, source_rank int").write.parquet(
        f"{folder}/branch_claims.parquet"
    )
    table(spark, map(policy, [*range(480), 7, 8, None]), POLICY.schema).write.parquet(
        f"{folder}/policies.parquet"
    )
    return str(folder)


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def get_max_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def get_shuffle_row_counts(df):
    """Run the query and return the number of rows written by each shuffle."""
    df.collect()
    row_counts = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            row_counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return row_counts


@pytest.mark.parametrize("coalescing", [False, True])
@pytest.mark.parametrize("group", [[], ["key"]])
def test_window_measures_across_partitions_match_standard_window(
    skewed, configure, group, coalescing
):
    configure("spark.sql.shuffle.partitions", 17)
    configure("spark.sql.adaptive.coalescePartitions.enabled", coalescing)
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    window = Window.partitionBy(*group).orderBy("id")
    measures = {
        "place": (row_number_measure(), row_number().over(window)),
        "total": (running_sum("amount"), F.sum("amount").over(window)),
        "most": (running_max("amount"), F.max("amount").over(window)),
        "before": (lag_measure("id"), lag(struct("id")).over(window)),
    }
    actual_df = with_window_measures(
        skewed, group, ["id"], **{name: pair[0] for name, pair in measures.items()}
    )
    expected_df = skewed.withColumns({name: pair[1] for name, pair in measures.items()})
    assert_rows_equal(
        *(df.withColumn("before", col("before.id")) for df in (actual_df, expected_df))
    )


@pytest.mark.parametrize("slices", [1, 17])
def test_global_ranking_matches_standard_sort(skewed, configure, slices):
    configure("spark.sql.shuffle.partitions", slices)
    sorted_ids = [
        key
        for _, key in sorted(
            (-amount, key)
            for amount, key in collect_sorted_rows(skewed, "amount", "id")
        )
    ]
    ranking = GlobalRanking(skewed, [desc("amount"), "id"])
    assert collect_sorted_rows(ranking.with_place("place"), "place", "id") == list(
        enumerate(sorted_ids, start=1)
    )
    for first, last in [(1, 1), (300, 4000), (5990, 7000), (1, 0)]:
        assert {
            key for (key,) in collect_sorted_rows(ranking.between(first, last), "id")
        } == set(sorted_ids[first - 1 : last])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, skewed, how):
    accounts_df = spark.range(300).selectExpr("id AS key", "-id AS balance")
    assert_rows_equal(
        skew.salted_join(skewed, accounts_df, ["key"], how),
        skewed.join(accounts_df, "key", how),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed, configure):
    configure("spark.sql.shuffle.partitions", 12)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    accounts_df = spark.range(500).toDF("key")
    assert get_max_partition_share(skewed.join(accounts_df, "key")) > 0.5
    assert (
        get_max_partition_share(skew.salted_join(skewed, accounts_df, ["key"])) < 0.25
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_retained_salt_column_identifies_hot_key(spark, skewed, configure, how):
    configure("spark.sql.shuffle.partitions", 4)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    accounts_df = spark.range(300).toDF("key")
    joined_df = skew.salted_join(skewed, accounts_df, ["key"], how, keep_pieces=True)
    assert_rows_equal(joined_df.drop(skew.PIECE), skewed.join(accounts_df, "key", how))
    assert joined_df.filter((col("key") == 7) != (col(skew.PIECE) > 0)).isEmpty()
    assert get_max_partition_share(joined_df) < 0.3


@pytest.mark.parametrize("broadcast_limit", [-1, 10**7])
def test_monthly_claims_match_sql_with_skewed_customer(
    spark, fleet_book, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    assert_matches_sql(
        claims.branch_monthly_claims(spark, fleet_book),
        fleet_book,
        claims.BRANCH_MONTHLY_CLAIMS_SQL,
    )


@pytest.mark.parametrize("broadcast_limit", [-1, 10**7])
def test_double_claims_match_sql_with_skewed_customer(
    spark, fleet_book, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    assert (
        skew.PIECE
        in cleaning.claims_known_customers(spark, fleet_book, keep_pieces=True).columns
    )
    assert_matches_sql(
        claims.double_claims(spark, fleet_book), fleet_book, claims.DOUBLE_CLAIMS_SQL
    )


@pytest.mark.parametrize("query", [claims.branch_monthly_claims, claims.double_claims])
def test_only_cleaning_and_customer_check_need_large_shuffles(
    spark, fleet_book, configure, query
):
    configure("spark.sql.shuffle.partitions", 6)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert (
        len(
            [
                row_count
                for row_count in get_shuffle_row_counts(query(spark, fleet_book))
                if row_count > 4000
            ]
        )
        == 2
    )


def test_lookup_table_is_broadcast_only_within_size_limit(
    spark, skewed, configure, monkeypatch, plan_of
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    lookup = skew.LookupTable(spark.range(300).toDF("key"), ["key"])
    within_limit_df = lookup.attach(skewed)
    monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", 100)
    over_limit_df = lookup.attach(skewed)
    assert "Broadcast" in plan_of(within_limit_df) and "Broadcast" not in plan_of(
        over_limit_df
    )
    assert_rows_equal(within_limit_df, over_limit_df)


def test_connected_components_match_set_union_reference(spark):
    rng = random.Random(4)
    chain = rng.sample(range(1000, 1200), 200)
    random_edges = [(rng.randrange(-50, 300), rng.randrange(300)) for _ in range(150)]
    edges = [
        *zip(chain, chain[1:]),
        *random_edges,
        *((2500, leaf) for leaf in range(2000, 3000)),
    ]
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(members), len(members))
        for node, members in components.items()
        if len(members) > 1
    )
    assert (
        collect_sorted_rows(
            connected_components(table(spark, edges, "a bigint, b bigint"), "a", "b")
        )
        == expected
    )


@pytest.mark.parametrize(
    "query", [rating.premium_output, rating.risk_output, cleaning.claims_clean]
)
def test_cleaning_shuffles_once_with_map_side_deduplication(
    spark, warehouses, plan_of, query
):
    plan = plan_of(query(spark, warehouses["small"]))
    assert plan.count("Exchange") == 1 and "Python" not in plan
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_customer_check_reads_only_policy_ids(spark, warehouses, plan_of):
    plan = plan_of(cleaning.claims_total(spark, warehouses["small"]))
    assert "PushedFilters: [IsNotNull(id)], ReadSchema: struct<id:bigint>" in plan


@pytest.mark.parametrize("broadcast_limit", [-1, 10**7])
def test_claims_are_aggregated_before_customer_join(
    spark, warehouses, plan_of, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    plan = plan_of(cleaning.claims_total(spark, warehouses["small"]))
    assert plan.index("Join") < plan.index("partial_sum")


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_cleanup_removes_only_short_lived_tables(spark, tmp_path):
    def write_scratch_table():
        return Path(urlparse(scratch.materialize(spark.range(3)).inputFiles()[0]).path)

    retained_path = write_scratch_table()
    with scratch.short_lived_tables():
        short_lived_paths = [
            write_scratch_table(),
            *run_concurrently(spark, write_scratch_table),
        ]
    assert retained_path.exists() and not any(
        path.exists() for path in short_lived_paths
    )
    for external_path in (str(tmp_path), f"{scratch.create_scratch_folder(spark)}/.."):
        with pytest.raises(ValueError, match="not in a temporary folder"):
            Files(spark).remove_temporary(external_path)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(MissingSettingError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(cluster_spark)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
