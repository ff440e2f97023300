"""Tests for deduplication, validation and quarantine reconciliation of policies and claims."""

from datetime import date

import pytest
from pyspark.sql.functions import rand

from motorbook.errors import LayoutError
from motorbook.operators.claims import claim_totals, clean_claims, valid_claims
from motorbook.operators.policies import clean_policies
from motorbook.plans.quarantine import quarantine_claims, quarantine_policies
from motorbook.sources.warehouse import Warehouse
from tests.builders import claim, claims, policies, policy, collect_sorted_rows
from tests.comparing import assert_rows_equal


@pytest.fixture
def awkward(spark, warehouses):
    return Warehouse(spark, warehouses["awkward"])


def test_policies_are_deduplicated_before_validation(spark):
    raw_df = policies(
        spark,
        policy(1, gender="Female", age=None),
        policy(1, gender="Male"),
        policy(2, gender=None, age=20),
        policy(2, gender="Male", age=50),
        policy(3, vehicle_age=""),
        policy(None),
    )
    assert collect_sorted_rows(clean_policies(raw_df), "id", "age") == [
        (2, 50),
        (3, 30),
    ]


def test_claim_deduplication_prefers_lowest_source_rank(spark):
    earlier_date = {"claim_date": date(2020, 1, 1)}
    raw_df = claims(
        spark,
        claim("a", 1, 1, source_rank=1, **earlier_date),
        claim("a", 1, 2),
        claim("A", 1, 3),
    )
    assert collect_sorted_rows(clean_claims(raw_df), "claim_id", "claim_amount") == [
        ("A", 3),
        ("a", 2),
    ]


def test_claim_totals_include_all_statuses_and_require_only_matching_policy(spark):
    policies_df = policies(spark, policy(1), policy(1), policy(2, age=None), policy(4))
    raw_df = claims(
        spark,
        claim("a"),
        claim("b", 1, -30, claim_status="Rejected"),
        claim("c", 2),
        claim("d", 3),
    )
    assert collect_sorted_rows(claim_totals(clean_claims(raw_df), policies_df)) == [
        (1, 70),
        (2, 100),
    ]


def test_schema_error_lists_all_missing_required_columns(spark):
    with pytest.raises(LayoutError, match="age, annual_premium"):
        clean_policies(policies(spark).drop("age", "annual_premium", "gender"))
    with pytest.raises(LayoutError, match="claim_date, branch"):
        clean_claims(claims(spark).drop("branch", "claim_date"))


@pytest.mark.parametrize(
    ("read", "clean"),
    [(Warehouse.policies, clean_policies), (Warehouse.claims, clean_claims)],
)
def test_cleaning_is_idempotent_and_invariant_to_row_order_and_duplicates(
    awkward, read, clean
):
    raw_df = read(awkward)
    assert_rows_equal(
        clean(clean(raw_df.union(raw_df).repartition(5).sortWithinPartitions(rand(1)))),
        clean(raw_df),
    )


def test_valid_and_quarantined_policies_reconcile_with_input(awkward, tmp_path):
    result = quarantine_policies(awkward.policies(), f"{tmp_path}/sorted")
    assert_rows_equal(result.kept, clean_policies(awkward.policies()))
    assert_rows_equal(
        result.kept.union(result.quarantined.drop("reason")), awkward.policies()
    )


def test_valid_and_quarantined_claims_reconcile_with_input(awkward, tmp_path):
    result = quarantine_claims(
        awkward.claims(), awkward.policies(), f"{tmp_path}/sorted"
    )
    assert_rows_equal(
        result.kept.drop("source_rank"),
        valid_claims(awkward.claims(), awkward.policies()),
    )
    assert_rows_equal(
        result.kept.union(result.quarantined.drop("reason")), awkward.claims()
    )
