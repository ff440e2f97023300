"""Tests for reports on small inputs with hand-calculated expected results."""

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr, lit

from motorbook.operators.history import build_policy_versions, join_ratings_as_of
from motorbook.operators.messages import deduplicate_claim_messages, rate_messages
from motorbook.operators.policies import compute_premiums, with_rating
from motorbook.operators.skew import PIECE
from motorbook.plans.renewal import BonusScale, compute_renewals
from motorbook.reports import development, feeds, review
from motorbook.reports.claims import compute_concentration, with_trailing_stats
from tests.builders import (
    claim,
    claims,
    messages,
    policies,
    policy,
    collect_sorted_rows,
    table,
)

SECONDS_PER_DAY = 86_400


def test_chain_ladder_returns_one_row_per_loss_month(spark):
    january, february, march, old_month, future_month = (
        date(year, month, 1)
        for year, month in [(2024, 1), (2024, 2), (2024, 3), (2022, 6), (2099, 12)]
    )
    # Each tuple is (report day, loss month, claim amount).
    reports = [
        (0, january, 100),
        (31, january, 50),
        (60, january, 30),
        (31, february, 200),
        (60, february, 250),
    ]
    reports += [(60, march, 40), (31, old_month, 7), (31, future_month, 9)]
    records = [
        (
            offset,
            day * SECONDS_PER_DAY,
            claim(str(offset), 1, amount, claim_date=loss_month),
        )
        for offset, (day, loss_month, amount) in enumerate(reports)
    ]
    reserves_df = development.chain_ladder(
        development.build_delay_triangle(
            deduplicate_claim_messages(messages(spark, *records))
        )
    )
    # The development factors are (150 + 450) / (100 + 200) for the first month and 180 / 150 for the second.
    assert collect_sorted_rows(reserves_df) == [
        (old_month, 21, False, 7, 1.0, 0),
        (january, 2, True, 180, 1.0, 0),
        (february, 1, True, 450, 1.2, 90),
        (march, 0, True, 40, 2.4, 56),
        (future_month, -909, False, 9, 1.0, 0),
    ]


def test_population_stability_index_applies_half_count_smoothing(spark):
    baseline_df, incoming_df = (
        table(spark, zip(ages), "age int") for ages in ([30, 30, 30], [30, None, None])
    )
    psi = (3 / 8 - 7 / 8) * math.log(3 / 7) + (5 / 8 - 1 / 8) * math.log(5)
    assert collect_sorted_rows(
        feeds.compute_population_stability(baseline_df, incoming_df, ["age"])
    ) == [("age", 2, 1, pytest.approx(psi, abs=1e-6))]


def test_as_of_join_applies_amendment_from_its_message_date(spark):
    records = [
        (1, 2 * SECONDS_PER_DAY - 0.001, policy(1, annual_premium=2000)),
        (2, 2 * SECONDS_PER_DAY, policy(1, annual_premium=3000)),
    ]
    claim_rows = [
        claim(f"day {day}", claim_date=date(2024, 1, day)) for day in (1, 2, 3)
    ] + [claim("stranger", 2)]
    rated_df = rate_messages(messages(spark, *records))
    joined_df = join_ratings_as_of(
        claims(spark, *claim_rows), rated_df, with_rating(policies(spark, policy(1)))
    )
    assert collect_sorted_rows(
        joined_df, "claim_id", "rated_from", "policy_offset", "final_premium"
    ) == [
        ("day 1", "file", None, 1000),
        ("day 2", "topic", 1, 2000),
        ("day 3", "topic", 2, 3000),
        ("stranger", "none", None, None),
    ]


def test_late_arriving_amendment_splits_existing_version(spark):
    records = [
        (1, 0, policy(1)),
        (2, 20, policy(1)),
        (3, 30, policy(1)),
        (4, 10, policy(1, age=70)),
    ]
    versions_df = build_policy_versions(rate_messages(messages(spark, *records)))
    intervals_df = versions_df.selectExpr(
        "version_no",
        "second(valid_from) a",
        "second(valid_to) b",
        "risk_score",
        "messages",
    )
    assert collect_sorted_rows(intervals_df) == [
        (1, 0, 10, 0, 1),
        (2, 10, 20, 30, 1),
        (3, 20, None, 0, 2),
    ]


def test_trailing_window_includes_day_365_and_excludes_day_366(spark):
    specs = {
        "a": (0, 1),
        "b": (365, 10),
        "c": (365, 100),
        "d": (366, 1000),
        "e": (732, 1),
    }
    rows = [
        claim(key, 1, amount, claim_date=date(2020, 1, 1) + timedelta(day))
        for key, (day, amount) in specs.items()
    ]
    stats_df = with_trailing_stats(claims(spark, *rows))
    assert collect_sorted_rows(
        stats_df, "claim_id", "prior_claims", "prior_amount", "days_since_previous"
    ) == [
        ("a", 0, 0, None),
        ("b", 1, 1, 365),
        ("c", 1, 1, 365),
        ("d", 2, 110, 1),
        ("e", 0, 0, 366),
    ]


def test_outliers_use_nearest_rank_quartiles_and_exclude_fence_value(spark):
    # Q1 and Q3 are the third and seventh of the nine positive amounts, so the fence is 20 + 3 * (20 - 10) = 50.
    amounts = [1, 2, 10, 11, 11, 12, 20, 50, "50.01", 0, -5]
    outliers_df = review.find_outliers(
        claims(spark, *[claim(str(i), 1, amount) for i, amount in enumerate(amounts)])
    )
    assert collect_sorted_rows(outliers_df, "claim_amount", "fence") == [
        (Decimal("50.01"), 50)
    ]


def test_audit_sample_selects_claim_whose_running_total_reaches_sampling_point(spark):
    amounts = {
        "a": "249999.99",
        "b": "0.01",
        "c": "499999.99",
        "d": "1000000.01",
        "e": -5,
    }
    sample_df = review.draw_audit_sample(
        claims(spark, *[claim(key, 1, amount) for key, amount in amounts.items()])
    )
    assert collect_sorted_rows(sample_df, "claim_id", "running_amount", "hits") == [
        ("b", 250_000, 1),
        ("d", 1_750_000, 3),
    ]


def test_lateness_bands_have_inclusive_upper_bounds(spark):
    delays = [
        0,
        0,
        0.001,
        60,
        60.001,
        3600,
        SECONDS_PER_DAY,
        SECONDS_PER_DAY + 1,
        7 * SECONDS_PER_DAY,
        7 * SECONDS_PER_DAY + 1,
    ]
    messages_df = messages(
        spark,
        *[
            (offset, 9 * SECONDS_PER_DAY - delay, None)
            for offset, delay in enumerate(delays)
        ],
    )
    assert collect_sorted_rows(
        feeds.compute_lateness(messages_df.withColumn("topic", lit("t"))),
        "max_lateness_ms",
        "band",
        "messages",
    ) == [
        (0, "none", 2),
        (60_000, "minute", 2),
        (3_600_000, "hour", 2),
        (86_400_000, "day", 1),
        (604_800_000, "week", 2),
        (604_801_000, "more", 1),
    ]


def test_flags_duplicates_with_same_customer_and_amount_within_seven_days(spark):
    rows = [
        claim(key, claim_date=date(2024, 1, day))
        for key, day in (("a", 1), ("b", 8), ("c", 16))
    ]
    duplicates_df = review.find_suspected_duplicates(
        claims(spark, *rows, claim("other amount", 1, 5), claim("other customer", 2))
    )
    assert collect_sorted_rows(
        duplicates_df, "claim_id", "previous_claim_id", "days_apart"
    ) == [("b", "a", 7)]


@pytest.mark.parametrize(
    "piece", ["0", "1 + ascii(claim_id) % 2"], ids=["together", "apart"]
)
def test_flags_duplicates_within_and_across_skew_buckets(spark, piece):
    days = {"a": 1, "b": 8, "c": 16, "d": 25, "e": 25}
    rows = [claim(key, claim_date=date(2024, 1, day)) for key, day in days.items()]
    valid_df = claims(spark, *rows, claim("undated", claim_date=None)).withColumn(
        PIECE, expr(piece)
    )
    assert collect_sorted_rows(
        review.find_suspected_duplicates(valid_df), "claim_id", "previous_claim_id"
    ) == [("b", "a"), ("e", "d")]
    assert collect_sorted_rows(
        review.find_suspected_duplicates(valid_df, days=8), "claim_id", "days_apart"
    ) == [("b", 7), ("c", 8), ("e", 0)]


def test_concentration_bands_are_assigned_by_rank(spark):
    totals_df = table(
        spark,
        enumerate(map(Decimal, [10, 50, 5, 30, 5])),
        "customer_id int, total_claim_amount decimal",
    )
    assert collect_sorted_rows(compute_concentration(totals_df, bands=2)) == [
        (1, 2, 80, 30, 0.8),
        (2, 3, 20, 5, 1.0),
    ]


def test_no_claims_bonus_level_is_updated_each_year(spark):
    def build_claim(claim_id, customer_id, year, amount=100, **overrides):
        return claim(
            claim_id, customer_id, amount, claim_date=date(year, 6, 1), **overrides
        )

    history = [
        build_claim("a", 2, 2023),
        build_claim("b", 3, 2020),
        build_claim("c", 3, 2020),
        build_claim("d", 3, 2019),
    ]
    history += [
        build_claim("e", 1, 2024, claim_status="Rejected"),
        build_claim("f", 1, 2024, 0),
    ]
    premiums_df = compute_premiums(
        policies(
            spark, *[policy(key, annual_premium=Decimal("100.05")) for key in (1, 2, 3)]
        )
    )
    renewals_df = compute_renewals(
        premiums_df, claims(spark, *history), BonusScale(2020, 2024)
    ).drop("final_premium")
    assert collect_sorted_rows(renewals_df) == [
        (1, 0, 0, 5, Decimal("50.03")),
        (2, 1, 0, 2, Decimal("80.04")),
        (3, 2, 1, 4, Decimal("60.03")),
    ]
    custom_scale = BonusScale(
        2022, 2023, up=2, down=1, discounts=(Decimal(0), Decimal("0.125"), Decimal(1))
    )
    assert collect_sorted_rows(
        compute_renewals(premiums_df, claims(spark, *history), custom_scale),
        "id",
        "renewal_premium",
    ) == [
        (1, 0),
        (2, Decimal("87.54")),
        (3, 0),
    ]
