"""Tests for tariff rating at boundary values and against Python decimal arithmetic."""

import itertools
import random
from dataclasses import replace
from decimal import ROUND_HALF_UP, Decimal

import pytest

from motorbook.functions.rating import STANDARD_TARIFF
from motorbook.operators.policies import compute_rule_breakdown, with_rating
from motorbook.reports.portfolio import compare_tariff_scenarios
from tests.builders import policies, policy, collect_sorted_rows

SENIOR = {"age": 61}
OLD = {"vehicle_age": "> 2 Years"}
DAMAGED = {"vehicle_damage": "Yes"}
UNINSURED = {"previously_insured": 0}


@pytest.mark.parametrize(
    ("base", "changes", "expected"),
    [
        pytest.param(
            "50000",
            {"age": 60},
            ("50000.00", "Normal", 0, "Low"),
            id="limits meet no rule",
        ),
        pytest.param(
            "10000", SENIOR, ("11500.00", "Normal", 30, "Low"), id="top of low"
        ),
        pytest.param(
            "45000",
            OLD | DAMAGED | UNINSURED,
            ("55350.00", "Normal", 60, "Medium"),
            id="top of medium",
        ),
        pytest.param(
            "50000.01",
            SENIOR | OLD | DAMAGED | UNINSURED,
            ("69000.01", "High", 100, "High"),
            id="all",
        ),
        pytest.param(
            "20660.50",
            DAMAGED | UNINSURED,
            ("23346.37", "Normal", 40, "Medium"),
            id="half a cent",
        ),
        pytest.param(
            "-20660.50",
            DAMAGED | UNINSURED,
            ("-23346.37", "Normal", 40, "Medium"),
            id="below zero",
        ),
        pytest.param(
            "57142.86",
            UNINSURED,
            ("60000.00", "Normal", 25, "Low"),
            id="status of the rounded price",
        ),
        pytest.param(
            "1",
            {"vehicle_age": ">2 years", "vehicle_damage": "yes"},
            ("1", "Normal", 0, "Low"),
            id="text",
        ),
    ],
)
def test_rating_at_boundary_values(spark, base, changes, expected):
    rated_df = with_rating(
        policies(spark, policy(1, annual_premium=Decimal(base), **changes))
    )
    premium, *ratings = expected
    assert collect_sorted_rows(
        rated_df, "final_premium", "premium_status", "risk_score", "risk_level"
    ) == [(Decimal(premium), *ratings)]


def test_surcharges_and_risk_points_are_additive_for_all_rule_combinations(spark):
    rules = [
        (SENIOR, "0.15", 30),
        (OLD, "0.10", 20),
        (DAMAGED, "0.08", 25),
        (UNINSURED, "0.05", 15),
    ]
    amounts = [
        Decimal(cents).scaleb(-2)
        for cents in [10**12 - 1, *random.Random(1).sample(range(10**7), 30)]
    ]
    rows, expected = [], []
    for key, (base, *flags) in enumerate(
        itertools.product(amounts, *[[False, True]] * len(rules))
    ):
        matched_rules = list(itertools.compress(rules, flags))
        rows.append(
            policy(
                key,
                annual_premium=base,
                **dict(item for rule in matched_rules for item in rule[0].items())
            )
        )
        premium = base * (1 + sum(Decimal(rule[1]) for rule in matched_rules))
        risk_score = sum(rule[2] for rule in matched_rules) + 10 * (base > 50000)
        expected.append(
            (key, premium.quantize(Decimal("0.01"), ROUND_HALF_UP), risk_score)
        )
    assert (
        collect_sorted_rows(
            with_rating(policies(spark, *rows)), "id", "final_premium", "risk_score"
        )
        == expected
    )


def test_tariff_supports_custom_surcharges_and_thresholds(spark):
    tariff = replace(
        STANDARD_TARIFF.with_surcharges(senior="0.125"),
        senior_above=50,
        high_status_above=Decimal(1100),
    )
    policies_df = policies(spark, policy(1, age=55), policy(2, age=70), policy(3))
    assert collect_sorted_rows(
        compare_tariff_scenarios(policies_df, {"younger": tariff})
    ) == [("younger", 3250, 100, 2, 1, 1, 2)]
    assert collect_sorted_rows(
        compute_rule_breakdown(policies_df, tariff), "adjustment"
    )[-1] == (Decimal("0.125"),)


def test_rejects_unknown_rule_name():
    with pytest.raises(ValueError, match="senoir"):
        STANDARD_TARIFF.with_surcharges(senoir=1)
