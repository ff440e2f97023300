"""Tests for maintaining stored claims: corrections, duplicate deliveries, file recalls and customer erasure."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from motorbook.plans.erasure import (
    LandedClaimsTarget,
    StoredTableTarget,
    erase_customers,
)
from motorbook.plans.incremental import IncrementalTotals
from motorbook.plans.ledger import ClaimLedger
from motorbook.plans.recall import RECALLED, RecallableTotals, build_restatement
from motorbook.schemas import CLAIM
from motorbook.sources.divided import PartitionedTable
from motorbook.sources.store import Store, Table
from motorbook.sources.topics import FolderTopic
from motorbook.sources.zones import rows_table
from motorbook.streaming.landing import LandingReport, land, read_landing_table
from tests.builders import (
    CLAIM_HEADER,
    claim,
    claims,
    counting_jobs,
    messages,
    policies,
    policy,
    collect_sorted_rows,
    table,
)


def make_claims_batch(spark, **files):
    rows = [
        row | {"file_name": name, "line_no": i}
        for name, file_rows in files.items()
        for i, row in enumerate(file_rows)
    ]
    return table(spark, rows, rows_table(CLAIM).schema)


def test_ledger_merge_rewrites_only_affected_months_and_is_idempotent(spark, tmp_path):
    def make_claim(claim_id, month, amount=100):
        return claim(claim_id, amount=amount, claim_date=date(2024, month, 5))

    ledger = ClaimLedger(spark, str(tmp_path))
    ledger.open(
        claims(
            spark,
            make_claim("same", 1),
            make_claim("moves", 2),
            make_claim("stays", 2),
            make_claim("rises", 4),
        )
    )
    january_files = [
        path for path in ledger.read().inputFiles() if "2024-01-01" in path
    ]
    corrections_df = claims(
        spark,
        make_claim("same", 1),
        make_claim("moves", 3),
        make_claim("rises", 4, 150),
        make_claim("new", 4),
    )

    assert ledger.merge(corrections_df) == ["2024-02-01", "2024-03-01", "2024-04-01"]
    files = set(ledger.read().inputFiles())
    assert january_files and files.issuperset(january_files)
    assert (
        ledger.merge(corrections_df) == [] and set(ledger.read().inputFiles()) == files
    )
    assert collect_sorted_rows(
        ledger.read().selectExpr(
            "claim_id", "month(claim_date) AS month", "claim_amount"
        )
    ) == [
        ("moves", 3, 100),
        ("new", 4, 100),
        ("rises", 4, 150),
        ("same", 1, 100),
        ("stays", 2, 100),
    ]


def test_batch_is_applied_exactly_once_despite_failures_and_retries(
    spark, tmp_path, monkeypatch
):
    totals = IncrementalTotals(spark, str(tmp_path))
    policies_df = policies(spark, policy(1), policy(2))
    totals.open(
        claims(spark, claim("old", 1, 100), claim("incomplete", 1, None)), policies_df
    )
    ignored_claims = [
        claim("old", 1, 1),
        claim("incomplete", 1, 2),
        claim("new", 2, 4),
        claim("stranger", 9, 8),
    ]
    batch_df = make_claims_batch(
        spark, a=[claim("new", 1, 20), claim("other", 2, 30)], b=ignored_claims
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(PartitionedTable, "merge", None)
        totals.apply(batch_df, policies_df)
    assert collect_sorted_rows(totals.read()) == [(1, 100, 0, 100)]
    for _ in range(2):
        totals.apply(batch_df, policies_df)
        assert collect_sorted_rows(totals.read()) == [(1, 100, 1, 120), (2, 0, 1, 30)]


def test_recall_promotes_later_duplicates_and_is_idempotent(spark, tmp_path):
    recalled_claims = [
        claim("moves", 1, 10),
        claim("was incomplete", 2, None),
        claim("equal", 3, 5),
        claim("late copy", 4, 1),
    ]
    later_claims = [
        claim("moves", 2, 20),
        claim("was incomplete", 2, 7),
        claim("equal", 3, 5),
    ]
    totals = RecallableTotals(spark, str(tmp_path))
    policies_df = policies(spark, *map(policy, range(5)))
    totals.open(
        make_claims_batch(
            spark, a=[claim("late copy", 4, 9)], b=recalled_claims, c=later_claims
        ),
        policies_df,
    )
    before_df = totals.read()
    deltas_df = totals.recall(["b", "never delivered"])
    restatement_df = build_restatement(before_df, totals.read(), deltas_df)
    assert collect_sorted_rows(restatement_df) == [
        (1, 10, 0, 1, 0),
        (2, 0, 27, 0, 2),
        (3, 5, 5, 1, 1),
        (4, 9, 9, 0, 0),
    ]

    assert totals.recall(["b"]).isEmpty()
    assert collect_sorted_rows(totals.read()) == [(2, 2, 27), (3, 1, 5), (4, 1, 9)]
    assert collect_sorted_rows(totals.store.read(RECALLED), "file_name", "line_no") == [
        ("b", i) for i in range(4)
    ]


def test_interrupted_erasure_resumes_with_original_customers(
    spark, tmp_path, monkeypatch
):
    rows = [
        claim("a", 7),
        claim("a", 7),
        claim("b", 8, "2.50", claim_status="two\nlines"),
        claim("c", None, 1),
    ]
    store = Store(spark, f"{tmp_path}/store")
    claims_table = Table("claims", CLAIM.schema)
    landing_path = f"{tmp_path}/landing"
    with store.change() as txn:
        txn.replace(claims_table, claims(spark, *rows))
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    topic.forward(
        messages(
            spark,
            *[
                (offset, 0, row)
                for offset, row in enumerate([*rows, claim("d", " 007")])
            ],
        ),
        "all",
    )
    land(topic, CLAIM, landing_path)
    targets = {
        "table": StoredTableTarget(store, claims_table, "customer_id", "claim_amount"),
        "csv": LandedClaimsTarget(spark, landing_path),
    }

    def erase(customer_id):
        return erase_customers(
            Store(spark, f"{tmp_path}/case"),
            claims(spark, claim("", customer_id)),
            targets,
        )

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(LandedClaimsTarget, "replace", None)
        erase(7)
    resumed, rerun = erase(8), erase(8)
    assert collect_sorted_rows(rerun.accounts) == [
        ("csv", 5, 2, 1, Decimal("3.50")),
        ("table", 4, 2, 1, Decimal("3.50")),
    ]
    assert len(resumed.to_expire) == 2 and rerun.to_expire == resumed.to_expire
    for remaining_df in (
        store.read(claims_table),
        read_landing_table(spark, landing_path, CLAIM),
    ):
        assert collect_sorted_rows(remaining_df, "claim_id", "claim_status") == [
            ("b", "two\nlines"),
            ("c", "Approved"),
        ]
    assert {
        part.read_text().splitlines()[0]
        for part in Path(landing_path).rglob("part-*.csv")
    } == {CLAIM_HEADER}
    assert land(topic, CLAIM, landing_path) == LandingReport(0, 0, 0)


def create_claims_table(spark, folder, *rows):
    store = Store(spark, str(folder))
    claims_table = Table("claims", CLAIM.schema)
    with store.change() as txn:
        txn.replace(claims_table, claims(spark, *rows))
    return StoredTableTarget(store, claims_table, "customer_id", "claim_amount")


@pytest.mark.parametrize("broadcast", [True, False])
def test_erasure_audit_handles_duplicates_nulls_and_empty_targets(
    spark, tmp_path, monkeypatch, configure, broadcast
):
    if not broadcast:
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
        for module in ("operators.skew", "plans.erasure"):
            monkeypatch.setattr(f"motorbook.{module}.BROADCAST_LIMIT_BYTES", 0)
    rows_by_target = {
        "all": [claim("a", 7), claim("a", 7), claim("b", 8, None)],
        "empty": [],
        "none": [claim("c", 9, None), claim("d", None, None)],
        "some": [
            claim("a", 7),
            claim("c", 9, -3),
            claim("c", 9, -3),
            claim(None, None, "0.50"),
        ],
    }
    targets = {
        name: create_claims_table(spark, tmp_path / name, *rows)
        for name, rows in rows_by_target.items()
    }
    customers_to_erase_df = table(
        spark, [(7,), (7,), (8,), (None,), (404,)], "customer_id bigint"
    )
    erasure = erase_customers(
        Store(spark, f"{tmp_path}/case"), customers_to_erase_df, targets
    )
    assert collect_sorted_rows(erasure.accounts) == [
        ("all", 3, 0, 2, 0),
        ("empty", 0, 0, 0, 0),
        ("none", 2, 2, 0, 0),
        ("some", 4, 3, 1, Decimal("-5.50")),
    ]
    assert [target.read().count() for target in targets.values()] == [0, 0, 2, 3]
    assert [Path(folder).parents[1].name for folder in erasure.to_expire] == [
        "all",
        "some",
    ]


def test_erasure_audit_job_count_is_independent_of_target_count(spark, tmp_path):
    targets = {
        name: create_claims_table(spark, tmp_path / name, claim("a", 1), claim("b", 2))
        for name in "abcd"
    }

    def count_erasure_jobs(names):
        case_store = Store(spark, f"{tmp_path}/case-{names}")
        selected_targets = {name: targets[name] for name in names}
        with counting_jobs(spark) as jobs:
            erase_customers(case_store, claims(spark, claim("", 404)), selected_targets)
        return len(jobs)

    assert count_erasure_jobs("abcd") == count_erasure_jobs("a")
