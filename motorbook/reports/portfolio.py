"""Portfolio reports comparing premiums and risk scores with claims experience."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    grouping_id,
    inline,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from motorbook.functions.columns import all_not_null, money_sum, safe_divide
from motorbook.functions.rating import STANDARD_TARIFF, Tariff
from motorbook.operators.claims import (
    aggregate_claims_by_customer,
    with_claims_experience,
)
from motorbook.operators.merging import diff_by_key
from motorbook.operators.policies import deduplicate_policies, with_rating
from motorbook.schemas import POLICY, RISK, TOTAL
from motorbook.scratch import materialize

# Disable each surcharge in turn, then lower and raise the senior age threshold.
STANDARD_SCENARIOS = {
    "current": STANDARD_TARIFF,
    "no_age": STANDARD_TARIFF.with_surcharges(senior=0),
    "no_vehicle_age": STANDARD_TARIFF.with_surcharges(old_vehicle=0),
    "no_damage": STANDARD_TARIFF.with_surcharges(damaged=0),
    "no_uninsured": STANDARD_TARIFF.with_surcharges(uninsured=0),
    "age_55": replace(STANDARD_TARIFF, senior_above=55),
    "age_65": replace(STANDARD_TARIFF, senior_above=65),
}


def customer_overview(
    policies: DataFrame, clean_claims: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Return premium, risk and claim metrics for each known customer with a clean policy or at least one claim."""
    is_complete = all_not_null(POLICY.required_names)
    rating_cols = ("final_premium", "premium_status", "risk_score", "risk_level")
    rated_df = with_rating(deduplicate_policies(policies), tariff).select(
        "id", *[when(is_complete, col(name)).alias(name) for name in rating_cols]
    )
    return (
        with_claims_experience(rated_df, clean_claims)
        .filter(col("final_premium").isNotNull() | (col("claims") > 0))
        .withColumn("loss_ratio", safe_divide("total_claim_amount", "final_premium"))
    )


def loss_ratio_cube(rated_df: DataFrame, clean_claims: DataFrame) -> DataFrame:
    """Compute premiums, claims and loss ratio by region, sales channel and risk level, with all subtotals.

    ``rolled_up`` is the grouping ID, with one bit set per rolled-up dimension. The cube is built from
    pre-aggregated totals at the finest grain, so policy rows are aggregated once rather than eight times.
    """
    dimensions = ("region_code", "policy_sales_channel", "risk_level")
    preaggregated_df = (
        with_claims_experience(rated_df, clean_claims)
        .groupBy(*dimensions)
        .agg(
            count("*").alias("policies"),
            count_if(col("premium_status") == "High").alias("high_policies"),
            F.sum("claims").alias("claims"),
            money_sum("final_premium").alias("premium_total"),
            money_sum("total_claim_amount").alias("claim_total"),
        )
    )
    count_cols = ("policies", "high_policies", "claims")
    total_cols = ("premium_total", "claim_total")
    cube_df = preaggregated_df.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        *[F.sum(name).alias(name) for name in count_cols],
        *[money_sum(name).alias(name) for name in total_cols],
    )
    loss_ratio = safe_divide("claim_total", "premium_total").alias("loss_ratio")
    return cube_df.select(
        "rolled_up", *dimensions, *count_cols, *total_cols, loss_ratio
    )


def compare_tariff_scenarios(
    clean_df: DataFrame,
    scenarios: Mapping[str, Tariff] = STANDARD_SCENARIOS,
    current_tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Reprice the portfolio under each scenario and compare it with ``current_tariff`` in a single pass."""
    premiums = clean_df.select(
        current_tariff.final_premium().alias("now"),
        *[
            tariff.final_premium().alias(f"price{i}")
            for i, tariff in enumerate(scenarios.values())
        ],
    )
    current_premium = col("now")

    def summarize_scenario(name: str, premium: Column) -> Column:
        status = scenarios[name].premium_status(premium)
        return struct(
            lit(name).alias("scenario"),
            money_sum(premium).alias("premium_total"),
            (money_sum(premium) - money_sum(current_premium))
            .cast(TOTAL)
            .alias("change_total"),
            count_if(status == "High").alias("high_policies"),
            count_if(premium > current_premium).alias("policies_up"),
            count_if(premium < current_premium).alias("policies_down"),
            count_if(status != current_tariff.premium_status(current_premium)).alias(
                "status_changes"
            ),
        )

    summaries = array(
        *[
            summarize_scenario(name, col(f"price{i}"))
            for i, name in enumerate(scenarios)
        ]
    )
    return premiums.agg(summaries.alias("rows")).select(inline("rows"))


def risk_score_gains(scored_df: DataFrame, clean_claims: DataFrame) -> DataFrame:
    """Return claims experience per risk score, with cumulative policy and claimant shares by descending score."""
    score_totals = (
        with_claims_experience(scored_df, clean_claims)
        .groupBy("risk_score")
        .agg(
            count("*").alias("policies"),
            count_if(col("claims") > 0).alias("claimants"),
            F.sum("claims").alias("claims"),
            money_sum("total_claim_amount").alias("claim_total"),
        )
    )
    # Unpartitioned windows are safe here because five rules yield at most 32 distinct scores.
    window = Window.orderBy(desc("risk_score"))
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return score_totals.withColumns(
        {
            "claim_frequency": safe_divide("claims", "policies"),
            "policy_share": safe_divide(
                F.sum("policies").over(window), F.sum("policies").over(full_window)
            ),
            "claimant_share": safe_divide(
                F.sum("claimants").over(window), F.sum("claimants").over(full_window)
            ),
        }
    )


def risk_migration(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Count policies for each transition from a stored risk level to a newly computed one."""
    old_level = when(isnull("stored"), "absent").otherwise(
        coalesce("stored.risk_level", lit("unknown"))
    )
    new_level = coalesce("fresh.risk_level", lit("absent"))
    score_change = col("fresh.risk_score").cast("bigint") - col("stored.risk_score")
    transitions = (
        diff_by_key(stored_df, new_df, RISK)
        .groupBy(old_level.alias("old_level"), new_level.alias("new_level"))
        .agg(count("*").alias("policies"), avg(score_change).alias("mean_score_change"))
    )
    share = safe_divide(
        "policies", F.sum("policies").over(Window.partitionBy("old_level"))
    )
    return transitions.select(
        "old_level",
        "new_level",
        "policies",
        share.alias("share_of_old"),
        "mean_score_change",
    )


def top_claimants(
    scored_df: DataFrame, clean_claims: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` customers by claim total in each region, with their share of the regional total.

    Spark applies the window group limit on ``place`` in every task before the shuffle, so even a
    large region shuffles only each task's top rows.
    """
    policies = scored_df.select(
        col("id").alias("customer_id"), "region_code", "risk_level"
    )
    customer_totals = aggregate_claims_by_customer(clean_claims).select(
        "customer_id", "total_claim_amount"
    )
    customers = materialize(customer_totals.join(policies, "customer_id"))
    rank_window = Window.partitionBy("region_code").orderBy(
        desc("total_claim_amount"), "customer_id"
    )
    top_customers = customers.withColumn(
        "place", row_number().over(rank_window)
    ).filter(col("place") <= top_n)
    region_totals = customers.groupBy(col("region_code").alias("region")).agg(
        F.sum("total_claim_amount").alias("region_total")
    )
    return top_customers.join(
        region_totals, col("region_code").eqNullSafe(col("region"))
    ).select(
        "customer_id",
        "region_code",
        "place",
        "total_claim_amount",
        "risk_level",
        safe_divide("total_claim_amount", "region_total").alias("region_share"),
    )
