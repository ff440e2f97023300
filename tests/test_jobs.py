"""Tests for the premium, risk and claims jobs using hand-written input files."""

from decimal import Decimal
from pathlib import Path

import pytest

from motorbook.errors import LayoutError, MissingSettingError
from motorbook.plans.jobs import run_claims_job, run_premium_job, run_risk_job
from motorbook.queries.catalog import all_queries
from motorbook.schemas import CLAIM, CLAIM_TOTAL, POLICY, RISK
from motorbook.sources.csv_files import (
    MULTILINE_DIALECT,
    read_text,
    read_written_result,
)
from motorbook.sources.replacing import get_versions_path
from motorbook.sources.topics import FolderTopic
from motorbook.streaming.landing import land
from tests.builders import (
    CLAIM_HEADER,
    POLICY_HEADER,
    claim,
    claims,
    messages,
    policies,
    policy,
    collect_sorted_rows,
    write_lines,
)


@pytest.fixture
def policy_file(tmp_path):
    return write_lines(
        tmp_path / "policies.csv",
        f"Note,{POLICY_HEADER}",
        '"a ""careful"", old customer",1,61,1,< 1 Year,No,10000.0',
        ",1,61,1,< 1 Year,No,10000.0",
        ",2,30,0,> 2 Years,Yes,60000",
        ",3,30,1,1-2 Year,No,NaN",
        ",,30,1,1-2 Year,No,1000",
        ending="\r\n",
    )


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/results/today"


def read_output_lines(directory):
    return {
        line
        for part in Path(directory).rglob("part-*.csv")
        for line in part.read_text().splitlines()
    }


def test_premium_job_writes_csv_with_header_and_returns_report(
    spark, policy_file, output
):
    report = run_premium_job(spark, policy_file, output)
    assert read_output_lines(output) == {
        "id,Base_Premium,Final_Premium,Premium_Status",
        "1,10000.00,11500.00,Normal",
        "2,60000.00,73800.00,High",
    }
    assert report.counts == {"clean_policies": 2, "output_rows": 2}
    assert {row["id"] for row in report.preview} == {1, 2}


def test_rerun_overwrites_output_and_retains_previous_version(
    spark, policy_file, output, tmp_path
):
    run_risk_job(spark, policy_file, output)
    new_csv = write_lines(
        tmp_path / "later.csv",
        POLICY_HEADER,
        *[f"{key},30,1,x,No,1" for key in range(10, 30)],
    )
    assert len(run_risk_job(spark, new_csv, output).preview) == 10
    assert collect_sorted_rows(read_written_result(spark, output, RISK)) == [
        (key, 0, "Low") for key in range(10, 30)
    ]
    assert read_output_lines(get_versions_path(output)) == {
        "id,Risk_Score,Risk_Level",
        "1,30,Low",
        "2,70,High",
    }


def test_failed_job_preserves_previous_output(spark, policy_file, output, tmp_path):
    run_risk_job(spark, policy_file, output)
    write_lines(tmp_path / "mixed/a.csv", POLICY_HEADER, "7,30,1,x,No,1")
    write_lines(
        tmp_path / "mixed/b.csv",
        ",".join(reversed(POLICY_HEADER.split(","))),
        "1,No,x,1,30,8",
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run_risk_job(spark, f"{tmp_path}/mixed", output)
    assert collect_sorted_rows(read_written_result(spark, output, RISK), "id") == [
        (1,),
        (2,),
    ]


def test_parses_float_formatted_integers_and_scientific_notation(
    spark, output, tmp_path
):
    csv_path = write_lines(
        tmp_path / "exported.csv",
        POLICY_HEADER,
        "1.0,61.0,0.0,x,No,1.2E7",
        "2,61.5,0,x,No,1",
    )
    assert run_risk_job(spark, csv_path, output).preview == [
        {"id": 1, "risk_score": 55, "risk_level": "Medium"}
    ]


def test_multiline_dialect_parses_quoted_line_breaks(spark, output, tmp_path):
    multiline_csv = write_lines(
        tmp_path / "noted.csv", f"Note,{POLICY_HEADER}", '"two', 'lines",1,61,1,x,No,1'
    )
    assert run_risk_job(
        spark, multiline_csv, output, dialect=MULTILINE_DIALECT
    ).preview == [{"id": 1, "risk_score": 30, "risk_level": "Low"}]


def test_claims_job_unions_branches_by_column_name(
    spark, policy_file, output, tmp_path
):
    first_csv = write_lines(
        tmp_path / "first.csv",
        CLAIM_HEADER,
        "C1,1,100.10,2024-01-05,Approved,Chennai",
        "C2,1,200.20,2024-01-06,Rejected,Chennai",
        "C3,2,,2024-01-07,Pending,Chennai",
    )
    second_csv = write_lines(
        tmp_path / "second.csv",
        "branch,claim_id,claim_amount,customer_id,claim_status,claim_date",
        "Mumbai,C1,999.00,1,Approved,2024-01-04",
        "Mumbai,C3,300.00,2,Approved,2024-01-07",
        "Mumbai,C4,400.00,3,Approved,2024-01-08",
        "Mumbai,C5,500.00,99,Approved,2024-01-08",
    )
    header_only_csv = write_lines(tmp_path / "idle.csv", CLAIM_HEADER)
    report = run_claims_job(
        spark, [first_csv, second_csv, header_only_csv], policy_file, output
    )
    assert collect_sorted_rows(read_written_result(spark, output, CLAIM_TOTAL)) == [
        (1, Decimal("300.30")),
        (3, 400),
    ]
    assert report.counts == {"clean_claims": 4, "valid_claims": 3, "customers": 2}


def test_csv_schema_error_lists_all_missing_columns(
    spark, policy_file, output, tmp_path
):
    partial_csv = write_lines(
        tmp_path / "short.csv", "claim_id,customer_id,claim_amount,claim_date"
    )
    with pytest.raises(
        LayoutError, match="required columns are missing: claim_status, branch"
    ):
        run_claims_job(spark, [partial_csv, partial_csv], policy_file, output)
    with pytest.raises(
        LayoutError, match="missing from some sources: branch, claim_status"
    ):
        run_claims_job(
            spark,
            [write_lines(tmp_path / "whole.csv", CLAIM_HEADER), partial_csv],
            policy_file,
            output,
        )
    with pytest.raises(LayoutError, match="missing: Age, Vehicle_Age$"):
        run_premium_job(
            spark,
            write_lines(tmp_path / "lower.csv", POLICY_HEADER.replace("Age", "age")),
            output,
        )


def test_missing_setting_error_lists_all_unset_paths(spark, policy_file, output):
    with pytest.raises(MissingSettingError, match="policies, output"):
        run_premium_job(spark, None, "")
    with pytest.raises(MissingSettingError, match="branch 2, branch 4"):
        run_claims_job(spark, ["a.csv", None, "c.csv", ""], policy_file, output)


def test_output_does_not_overwrite_unrelated_files(spark, policy_file, tmp_path):
    unrelated_file = Path(write_lines(tmp_path / "letters/a.txt", "keep me"))
    for output_path in (unrelated_file, unrelated_file.parent, tmp_path):
        with pytest.raises(FileExistsError):
            run_risk_job(spark, policy_file, str(output_path))
    assert unrelated_file.exists()


def test_default_dialect_accepts_literal_quote_but_rejects_unclosed_quote(
    spark, output, tmp_path
):
    valid_csv = write_lines(
        tmp_path / "stray.csv",
        f"Note,{POLICY_HEADER}",
        '17" rims,1,61,1,"x, ""y""",No,1',
    )
    assert run_risk_job(spark, valid_csv, output).counts["output_rows"] == 1
    multiline_csv = write_lines(
        tmp_path / "noted.csv",
        f"{POLICY_HEADER},Note",
        '1,61,1,"x",No,1,"two ""',
        'lines"',
    )
    with pytest.raises(Exception, match="unclosed quote"):
        run_risk_job(spark, multiline_csv, output)


def test_default_dialect_splits_large_csv_into_partitions(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    raw_df = read_text(
        spark,
        write_lines(
            tmp_path / "large.csv", "id,Note", *[f'{key},"a,b"' for key in range(900)]
        ),
    )
    assert raw_df.rdd.getNumPartitions() > 5
    assert collect_sorted_rows(raw_df) == sorted(
        (str(key), "a,b") for key in range(900)
    )


def test_jobs_auto_detect_dialect_of_landed_files(spark, tmp_path):
    special_strings = ["two\nlines", 'a "quote', "\ufdd0", " "]
    rows_by_feed = {
        POLICY: [
            policy(key, gender=text, vehicle_age=text)
            for key, text in enumerate(special_strings)
        ],
        CLAIM: [
            claim(text, key, claim_status=text)
            for key, text in enumerate(special_strings)
        ],
    }
    for feed, rows in rows_by_feed.items():
        topic = FolderTopic(spark, f"{tmp_path}/topics/{feed.name}")
        topic.forward(
            messages(spark, *[(offset, 0, row) for offset, row in enumerate(rows)]),
            "all",
        )
        land(topic, feed, f"{tmp_path}/{feed.name}")
    for job in (run_premium_job, run_risk_job):
        assert (
            job(spark, f"{tmp_path}/policy", f"{tmp_path}/{job.__name__}").counts[
                "output_rows"
            ]
            == 4
        )
    report = run_claims_job(
        spark,
        [f"{tmp_path}/claims/batch_no=0"],
        f"{tmp_path}/policy",
        f"{tmp_path}/totals",
    )
    assert report.counts == {"clean_claims": 4, "valid_claims": 4, "customers": 4}


@pytest.mark.parametrize(
    "name", ["policy_clean", "premium_job", "risk_job", "claims_clean", "claims_job"]
)
def test_warehouse_schema_error_lists_all_missing_columns(spark, tmp_path, name):
    missing_columns = (
        ["claim_amount", "branch"]
        if name.startswith("claims")
        else ["age", "vehicle_damage"]
    )
    policies(spark, policy(1)).drop(*missing_columns).write.parquet(
        f"{tmp_path}/policies.parquet"
    )
    claims(spark, claim("a")).drop(*missing_columns).write.parquet(
        f"{tmp_path}/branch_claims.parquet"
    )
    with pytest.raises(
        LayoutError,
        match=f"required columns are missing: {', '.join(missing_columns)}$",
    ):
        all_queries()[name](spark, str(tmp_path))
