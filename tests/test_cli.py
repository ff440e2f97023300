"""Tests for the CLI commands, run in the order an operator would use them."""

import json

import pytest

from motorbook.cli import main
from tests.builders import CLAIM_HEADER, POLICY_HEADER, write_lines


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to ``tmp_path`` and returns the command's output."""
    write_lines(
        tmp_path / "zones/raw/policy/p.csv",
        POLICY_HEADER,
        "1,61,1,x,No,200",
        "2,30,1,x,No,100",
    )
    write_lines(
        tmp_path / "zones/raw/claims/c.csv",
        CLAIM_HEADER,
        "a,1,5.50,2024-01-01,Approved,Mumbai",
    )

    def run_command(command, status=0):
        assert (
            main([arg.replace("@", str(tmp_path)) for arg in command.split()], spark)
            == status
        )
        captured = capsys.readouterr()
        return (
            json.loads(captured.out)
            if captured.out.startswith("{")
            else captured.out + captured.err
        )

    return run_command


def test_batch_commands_load_csv_files_into_serving_tables(run):
    assert (
        run("premium --policies @/zones/raw/policy --output @/premium")["counts"][
            "output_rows"
        ]
        == 2
    )
    run("risk --policies @/zones/raw/policy/p.csv --output @/risk --multiline")
    claims_report = run(
        "claims --branches @/zones/raw/claims --policies @/zones/raw/policy --output @/claims"
    )
    assert claims_report["preview"] == [
        {"customer_id": 1, "total_claim_amount": "5.50"}
    ]
    assert "207.00" in run(
        "renew --premium @/premium --branches @/zones/raw/claims --years 2021 2024 --output @/new"
    )
    load_reports = run(
        "load --premium @/premium --claims @/claims --risk @/risk --serving @/serving"
    )
    assert load_reports["premium"]["inserted_total"] == "330.00"


def test_streaming_commands_publish_and_consume_topics(run):
    assert run(
        "publish policy @/zones/raw/policy/p.csv --topic @/policy --batch-messages 1"
    ) == {"sent": 2}
    assert run("publish claims @/zones/raw/claims --topic @/claims") == {"sent": 1}
    counts = run(
        "land policy --topic @/policy --topic-option maxFilesPerTrigger 1 --landing @/landed --strict"
    )
    assert counts == {"consumed": 2, "landed": 2, "quarantined": 0}
    assert (
        run("land policy --topic @/policy --landing @/landed --until-silent 0.3")[
            "consumed"
        ]
        == 0
    )
    assert run("risk --policies @/landed --output @/risk")["counts"]["output_rows"] == 2
    reports = run(
        "run-topics --policy-topic @/policy --claims-topic @/claims --zones @/zones --serving @/serving"
    )
    assert [report["rows_inserted"] for report in reports.values()] == [2, 1, 2]
    assert "5.50" in run(
        "follow-claims --topic @/claims --policies @/zones/raw/policy --store @/live"
    )
    assert "Low" in run("follow-risk --topic @/policy --store @/live")


def test_upload_commands_validate_promote_and_load_files(run):
    assert "c.csv" in run("validate claims @/zones/raw/claims --store @/verdicts")
    assert run("promote claims --zones @/zones") == {"moved": 1}
    assert (
        run("run-uploads --zones @/zones --serving @/serving")["risk"]["rows_inserted"]
        == 2
    )
    assert "archive" in run("status uploads --zones @/zones")


def test_query_command_prints_or_saves_result(run, spark, warehouses, tmp_path):
    assert "policies_clean" in run(
        f"query policy_counts --warehouse {warehouses['awkward']}"
    )
    run(f"query policy_counts --warehouse {warehouses['awkward']} --save @/counts")
    assert spark.read.parquet(f"{tmp_path}/counts").count() == 3


def test_invalid_input_exits_with_error_message(run):
    error_output = run(
        "premium --policies @/zones/raw/claims --output @/premium", status=1
    )
    assert "required columns are missing: id, Age" in error_output
    assert "Path does not exist" in run(
        "risk --policies @/mistyped.csv --output @/risk", status=1
    )
