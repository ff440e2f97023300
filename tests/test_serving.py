"""Tests for loading Parquet and JDBC serving tables. JDBC tests use in-memory Derby, embedded in the Spark JVM."""

import uuid
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from motorbook.errors import ConcurrentChangeError, LayoutError
from motorbook.files import Files
from motorbook.plans.loading import LoadError, load_result, load_results
from motorbook.schemas import RESULTS, RISK
from motorbook.sources.csv_files import read_result, overwrite_result
from motorbook.sources.divided import PartitionedTable
from motorbook.sources.jdbc import JdbcServing
from motorbook.sources.serving import LoadReport, ParquetServing
from motorbook.sources.store import Store, Table
from tests.builders import counting_jobs, collect_sorted_rows, table, write_lines

RISK_HEADER = "id,Risk_Score,Risk_Level"


@pytest.fixture
def database(spark):
    return JdbcServing(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=2
    )


@pytest.fixture(params=["parquet", "jdbc"])
def serving(request, spark, tmp_path, database):
    return (
        database
        if request.param == "jdbc"
        else ParquetServing(spark, f"{tmp_path}/serving")
    )


def test_load_inserts_only_new_keys(serving, tmp_path):
    write_lines(tmp_path / "old/part-0.csv", RISK_HEADER, "1,10,Low", "9,90,High")
    write_lines(
        tmp_path / "new/part-0.csv",
        RISK_HEADER,
        "1,70,High",
        f"{2**40},35,Medium",
        f"{2**40},35,Medium",
    )
    load_result(serving, RISK, f"{tmp_path}/old")
    assert load_result(serving, RISK, f"{tmp_path}/new") == LoadReport(2, 105, 1, 35)
    assert load_result(serving, RISK, f"{tmp_path}/new") == LoadReport(2, 105, 0, 0)
    assert collect_sorted_rows(serving.read(RISK)) == [
        (1, 10, "Low"),
        (9, 90, "High"),
        (2**40, 35, "Medium"),
    ]


def test_load_uses_per_file_headers_and_ignores_non_part_files(serving, tmp_path):
    folder = tmp_path / "risk [new]"
    write_lines(folder / "notes.csv", RISK_HEADER, "8,8,Low")
    assert load_result(serving, RISK, str(folder)) == LoadReport(0, 0, 0, 0)
    write_lines(folder / "part-0.csv", RISK_HEADER, "1,10,Low")
    write_lines(
        folder / "part-1 copy.csv",
        '"Risk_Score",Note,Risk_Level,id',
        "20,see Risk_Level,Low,2",
        ending="\r\n",
    )
    write_lines(folder / "part-2.csv")
    load_result(serving, RISK, str(folder))
    assert collect_sorted_rows(serving.read(RISK)) == [(1, 10, "Low"), (2, 20, "Low")]


def test_failed_load_leaves_table_unchanged_and_retry_completes(serving, tmp_path):
    folders = [f"{tmp_path}/{result.name}" for result in RESULTS]
    write_lines(
        tmp_path / "premium/part-0.csv",
        "id,Base_Premium,Final_Premium,Premium_Status",
        "1,1,1.15,Normal",
    )
    write_lines(
        tmp_path / "claims/part-0.csv", "customer_id,Total_Claim_Amount", "1,5.00"
    )
    write_lines(
        tmp_path / "claims/part-1.csv", "customer_id,Total_Claim_Amount", "2,five"
    )
    write_lines(tmp_path / "risk/part-0.csv", RISK_HEADER, "1,10,Low")
    with pytest.raises(
        LoadError, match="claims failed; already loaded: premium"
    ) as exc_info:
        load_results(serving, *folders)
    assert "malformed Total_Claim_Amount: 'five'" in str(exc_info.value.__cause__)
    assert [serving.read(result).count() for result in RESULTS] == [1, 0, 0]

    write_lines(
        tmp_path / "claims/part-1.csv", "customer_id,Total_Claim_Amount", "2,5.01"
    )
    reports = load_results(serving, *folders)
    assert [report.rows_inserted for report in reports.values()] == [0, 2, 1]
    assert reports["claims"].inserted_total == Decimal("10.01")


def test_upsert_updates_changed_rows_and_preserves_others(spark, serving):
    serving.insert_absent(
        RISK,
        table(spark, [(1, 0, "Low"), (2, None, "Low"), (3, 0, "Low")], RISK.schema),
    )
    updates_df = table(
        spark, [(1, 0, "Low"), (2, 0, "Low"), (4, 0, "Low")], RISK.schema
    )
    first = serving.upsert(RISK, updates_df)
    second = serving.upsert(RISK, updates_df)
    assert (first.inserted, first.updated, first.unchanged, first.kept) == (1, 1, 1, 1)
    assert (second.inserted, second.updated, second.unchanged, second.kept) == (
        0,
        0,
        3,
        1,
    )
    assert collect_sorted_rows(serving.read(RISK)) == [
        (key, 0, "Low") for key in (1, 2, 3, 4)
    ]


def test_jdbc_insert_is_atomic_when_a_row_is_rejected(spark, database):
    input_df = table(
        spark,
        [(key, 0, "Low" if key else "too long " * 5) for key in range(50)],
        RISK.schema,
    )
    with pytest.raises(Exception, match="truncation"):
        database.insert_absent(RISK, input_df)
    assert database.read(RISK).isEmpty()


def add_up(rows):
    return rows.groupBy("key").sum("amount").toDF("key", "amount")


SUMS = Table("sums", "key int, amount bigint")


def test_failed_transaction_is_not_visible(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    df = table(spark, [(1, 5)], SUMS.schema)
    with store.change() as txn:
        txn.append(SUMS, df)
    with pytest.raises(KeyError), store.change() as txn:
        txn.append(SUMS, df)
        raise KeyError
    assert collect_sorted_rows(store.read(SUMS)) == [(1, 5)]
    assert len(store.unused_folders()) == 1


def test_concurrent_write_conflict_fails_later_commit(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(ConcurrentChangeError), store.change() as outer_txn:
        outer_txn.marks["writer"] = 1
        with store.change() as inner_txn:
            inner_txn.marks["writer"] = 2
    assert store.snapshot().marks == {"writer": 2}


def test_merge_writes_plain_parquet_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path))
    sums_table = PartitionedTable("sums", SUMS.schema, lambda state: col("key") % 2)
    for amount in range(6):
        previous_folders = set(store.snapshot().locations(sums_table))
        with store.change() as txn:
            sums_table.merge(
                txn, table(spark, [(amount % 2, amount)], SUMS.schema), add_up
            )
    folders = store.snapshot().locations(sums_table)
    assert (
        collect_sorted_rows(spark.read.parquet(*folders))
        == collect_sorted_rows(store.read(sums_table))
        == [(0, 6), (1, 9)]
    )
    assert [
        folder.rpartition("/")[2] for folder in previous_folders.intersection(folders)
    ] == ["part=0"]
    assert len(store.unused_folders()) == 4


def test_read_result_skips_header_scan_for_unmodified_output(spark, tmp_path):
    overwrite_result(
        table(spark, [(1, 10, "Low")], RISK.schema), f"{tmp_path}/risk", RISK
    )
    with counting_jobs(spark) as jobs:
        result_df = read_result(spark, f"{tmp_path}/risk", RISK)
    assert jobs == [] and collect_sorted_rows(result_df) == [(1, 10, "Low")]
    write_lines(
        tmp_path / "risk/part-added.csv", "Risk_Level,Risk_Score,id", "High,90,2"
    )
    assert collect_sorted_rows(read_result(spark, f"{tmp_path}/risk", RISK)) == [
        (1, 10, "Low"),
        (2, 90, "High"),
    ]
    write_lines(tmp_path / "risk/part-short.csv", "id", "3")
    with pytest.raises(
        LayoutError,
        match="part-short.csv: required columns are missing: Risk_Level, Risk_Score",
    ):
        read_result(spark, f"{tmp_path}/risk", RISK)


def test_result_loads_after_overwrite_fails_between_renames(
    spark, tmp_path, monkeypatch
):
    folder = f"{tmp_path}/risk"
    original_move = Files.move
    overwrite_result(table(spark, [(1, 10, "Low")], RISK.schema), folder, RISK)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            Files,
            "move",
            lambda files, src, dst: (
                1 / 0 if dst == folder else original_move(files, src, dst)
            ),
        )
        overwrite_result(table(spark, [(2, 90, "High")], RISK.schema), folder, RISK)
    assert not (tmp_path / "risk").exists()
    assert load_result(
        ParquetServing(spark, f"{tmp_path}/serving"), RISK, folder
    ) == LoadReport(1, 90, 1, 90)
