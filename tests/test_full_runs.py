"""End-to-end pipeline tests for file and topic sources, covering failures, retries and restarts."""

import json
from decimal import Decimal
from pathlib import Path

import pytest

from motorbook.functions.rating import STANDARD_TARIFF
from motorbook.plans.full_runs import (
    TOPIC_RUNS,
    UPLOAD_RUNS,
    run_from_topics,
    run_from_uploads,
)
from motorbook.plans.run_log import RunLog, RunOptions
from motorbook.queries import serving as queries
from motorbook.queries.uploads import FILE_VALIDATION_SQL
from motorbook.schemas import CLAIM, CLAIM_TOTAL, POLICY, PREMIUM, RESULTS
from motorbook.sources.csv_files import read_written_result
from motorbook.sources.serving import ParquetServing
from motorbook.sources.topics import FolderTopic
from motorbook.sources.zones import Zones
from tests.builders import (
    CLAIM_HEADER,
    POLICY_HEADER,
    claim,
    messages,
    policy,
    collect_sorted_rows,
    write_lines,
)
from tests.comparing import run_sql


class FailingClaimsServingStore(ParquetServing):
    def insert_absent(self, layout, incoming_df):
        if layout is CLAIM_TOTAL:
            raise ConnectionError("claims are offline")
        return super().insert_absent(layout, incoming_df)


def list_csv_files(directory):
    return sorted(path.name for path in Path(directory).rglob("*.csv"))


def test_failed_run_resumes_on_restart_and_archives_only_after_success(spark, tmp_path):
    zones = Zones(f"{tmp_path}/zones")
    serving_dir = f"{tmp_path}/serving"
    notifications = []
    options = RunOptions(retries=1, retry_seconds=0, notify=notifications.append)
    write_lines(f"{zones.raw(POLICY)}/1.csv", POLICY_HEADER, "1,61,1,x,No,200")
    write_lines(
        f"{zones.raw(POLICY)}/2.csv", POLICY_HEADER, "1,20,1,x,No,100", "2,,1,x,No,100"
    )
    write_lines(f"{zones.raw(POLICY)}/3.csv", "id", "3")
    write_lines(
        f"{zones.raw(CLAIM)}/4.csv",
        CLAIM_HEADER,
        "a,2,5.50,2024-01-01,x,y",
        "b,3,7,2024-01-01,x,y",
    )
    with pytest.raises(ConnectionError):
        run_from_uploads(
            zones, FailingClaimsServingStore(spark, serving_dir), options=options
        )
    assert list_csv_files(f"{zones.root}/raw") == ["1.csv", "2.csv", "4.csv"]
    assert list_csv_files(zones.rejected(POLICY)) == ["3.csv"]

    write_lines(f"{zones.raw(POLICY)}/5.csv", POLICY_HEADER, "5,20,1,x,No,100")
    serving = ParquetServing(spark, serving_dir)
    reports = run_from_uploads(zones, serving, options=options)
    assert [report.inserted_total for report in reports.values()] == [
        230,
        Decimal("5.50"),
        30,
    ]
    assert [collect_sorted_rows(serving.read(layout)) for layout in RESULTS] == [
        [(1, 200, 230, "Normal")],
        [(2, Decimal("5.50"))],
        [(1, 30, "Low")],
    ]
    assert list_csv_files(f"{zones.root}/archive") == ["1.csv", "2.csv", "4.csv"]
    assert list_csv_files(f"{zones.root}/raw") == ["5.csv"]

    assert [(event.run_id, event.succeeded) for event in notifications] == [
        ("run-000001", False),
        ("run-000001", True),
    ]
    attempts_df = (
        RunLog(spark, zones.status(UPLOAD_RUNS)).attempts().filter("stage LIKE 'load%'")
    )
    assert collect_sorted_rows(
        attempts_df, "stage", "attempt", "status", "message"
    ) == [
        ("load_claims", 1, "failed", "ConnectionError: claims are offline"),
        ("load_claims", 2, "failed", "ConnectionError: claims are offline"),
        ("load_claims", 3, "succeeded", None),
        ("load_premium", 1, "succeeded", None),
        ("load_risk", 1, "succeeded", None),
    ]

    next_reports = run_from_uploads(zones, serving, options=options)
    assert [report.rows_inserted for report in next_reports.values()] == [1, 0, 1]
    assert notifications[-1].run_id == "run-000002"

    processed_files = list_csv_files(f"{zones.root}/processed")
    write_lines(f"{zones.raw(POLICY)}/6.csv", "id", "6")
    assert [
        report.rows_offered
        for report in run_from_uploads(zones, serving, options=options).values()
    ] == [0, 0, 0]
    assert (
        list_csv_files(f"{zones.root}/processed") == processed_files
        and notifications[-1].succeeded
    )
    assert collect_sorted_rows(
        read_written_result(spark, zones.result(PREMIUM), PREMIUM), "id"
    ) == [(5,)]


def test_rerun_from_topics_is_idempotent(spark, tmp_path):
    zones = Zones(f"{tmp_path}/zones")
    serving = ParquetServing(spark, f"{tmp_path}/serving")
    topics = [FolderTopic(spark, f"{tmp_path}/{name}") for name in ("policy", "claims")]
    topics[0].forward(messages(spark, (1, 0, policy(1)), (2, 0, None)), "all")
    topics[1].forward(
        messages(
            spark, (1, 0, claim("a", 1, 1, branch="Mumbai")), (2, 0, claim("a", 1, 2))
        ),
        "all",
    )
    first_run, second_run = (run_from_topics(*topics, zones, serving) for _ in range(2))
    assert [
        (report.rows_offered, report.rows_inserted) for report in first_run.values()
    ] == [(1, 1)] * 3
    assert [
        (report.rows_offered, report.rows_inserted) for report in second_run.values()
    ] == [(1, 0)] * 3
    assert collect_sorted_rows(serving.read(CLAIM_TOTAL)) == [(1, 2)]
    landings_df = (
        RunLog(spark, zones.status(TOPIC_RUNS))
        .attempts()
        .filter("stage = 'land_policy'")
    )
    assert collect_sorted_rows(
        landings_df.selectExpr("run_id", "counts.landed", "counts.quarantined")
    ) == [
        ("run-000001", 1, 1),
        ("run-000002", 0, 0),
    ]

    run_from_topics(
        *topics, zones, serving, STANDARD_TARIFF.with_surcharges(damaged="0.12")
    )
    jobs_df = (
        RunLog(spark, zones.status(TOPIC_RUNS))
        .attempts()
        .filter("stage IN ('premium', 'jobs')")
    )
    assert [
        status for _, status in collect_sorted_rows(jobs_df, "run_id", "status")
    ] == ["succeeded", "skipped", "succeeded"]


def test_status_log_accounts_for_every_upload(spark, warehouses):
    warehouse_dir = warehouses["awkward"]
    attempts = {
        row.stage: row for row in queries.run_status_log(spark, warehouse_dir).collect()
    }
    assert {row.status for row in attempts.values()} == {"succeeded"}
    assert attempts["run"].message == "9 stages succeeded, 0 attempts failed"
    accepted = run_sql(warehouse_dir, FILE_VALIDATION_SQL)["accepted"].to_pylist()
    file_counts = [
        json.loads(attempts[stage].counts)["files"]
        for stage in ("validate", "set_aside", "archive")
    ]
    assert file_counts == [len(accepted), accepted.count(False), accepted.count(True)]
    for load in run_sql(warehouse_dir, queries.FULL_RUN_FROM_UPLOADS_SQL).to_pylist():
        assert (
            json.loads(attempts[f"load_{load['table_name']}"].counts)["rows_inserted"]
            == load["rows_inserted"]
        )
