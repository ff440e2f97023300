"""Claim reports by time period, branch and customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    lit,
    row_number,
    trunc,
    unix_date,
    when,
    year,
)

from motorbook.functions.columns import (
    money_sum,
    coalesce_zero,
    integer_divide,
    safe_divide,
)
from motorbook.operators.ordered import GlobalRanking
from motorbook.operators.skew import PIECE, LookupTable, build_hot_key_predicate
from motorbook.schemas import TOTAL
from motorbook.scratch import materialize

STATUSES = ("Approved", "Rejected", "Pending")
CUSTOMER_DAY = ("customer_id", "claim_date")


def summarize_branch_months(valid_df: DataFrame) -> DataFrame:
    """Aggregate claims by branch and month, with amounts per status and a year-to-date total.

    If the claims still have the ``PIECE`` salt column from the customer validation join, the distinct
    customer count reuses that join's partitioning. Only fleet accounts, the hot keys that the join
    salted, then need deduplicating across partitions.
    """
    status = col("claim_status")
    amount = col("claim_amount")
    customer = col("customer_id")
    df = valid_df.withColumn("claim_month", trunc("claim_date", "month"))
    customer_count = count_distinct(customer)
    if PIECE in valid_df.columns:
        dedup_window = Window.partitionBy(
            customer, PIECE, "branch", "claim_month"
        ).orderBy(customer)
        df = df.withColumn("is_first", row_number().over(dedup_window) == 1)
        is_hot_key = col(PIECE) > 0
        customer_count = count_if(col("is_first") & ~is_hot_key) + count_distinct(
            when(is_hot_key, customer)
        )
    monthly_totals = df.groupBy("branch", "claim_month").agg(
        count("*").alias("claims"),
        customer_count.alias("customers"),
        *[
            money_sum(when(status == name, amount)).alias(f"{name.lower()}_amount")
            for name in STATUSES
        ],
        money_sum(when(~status.isin(*STATUSES), amount)).alias("other_amount"),
        money_sum(amount).alias("total_amount"),
    )
    ytd_window = Window.partitionBy("branch", year("claim_month")).orderBy(
        "claim_month"
    )
    return monthly_totals.withColumn(
        "year_to_date", F.sum("total_amount").over(ytd_window).cast(TOTAL)
    )


def compute_concentration(customer_totals: DataFrame, bands: int = 100) -> DataFrame:
    """Bucket customers into equal-sized bands by exact rank of claim total, with each band's cumulative share."""
    ranking = GlobalRanking(
        customer_totals, [desc("total_claim_amount"), "customer_id"]
    )
    ranked_df = ranking.with_place("place")
    customer_count = max(ranking.size, 1)
    band = integer_divide(col("place") * bands + customer_count - 1, customer_count)
    band_totals = ranked_df.groupBy(band.cast("int").alias("band")).agg(
        count("*").alias("customers"),
        money_sum("total_claim_amount").alias("band_total"),
        F.min("total_claim_amount").alias("lowest_total"),
    )
    # Unpartitioned windows are safe here because there is only one row per band.
    running_window = Window.orderBy("band")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.sum("band_total")
    return band_totals.withColumn(
        "cumulative_share",
        safe_divide(total.over(running_window), total.over(full_window)),
    )


def _build_trailing_stat_columns(
    claim_count: Column, amount: Column, lookback_days: int
) -> dict[str, Column]:
    """Build trailing statistics from per-row claim counts and amounts, excluding each row's own date."""
    epoch_day = unix_date("claim_date")
    customer_window = Window.partitionBy("customer_id").orderBy(epoch_day)
    prior_frame = customer_window.rangeBetween(Window.unboundedPreceding, -1)
    expired_frame = customer_window.rangeBetween(
        Window.unboundedPreceding, -lookback_days - 1
    )

    def trailing_sum(value: Column, data_type: str) -> Column:
        """Subtract two cumulative sums, since a sliding frame would re-sum the whole lookback for every row."""
        prior, expired = (
            coalesce_zero(F.sum(value).over(frame), data_type)
            for frame in (prior_frame, expired_frame)
        )
        return (prior - expired).cast(data_type)

    return {
        "prior_claims": trailing_sum(claim_count, "bigint"),
        "prior_amount": trailing_sum(amount, TOTAL),
        "days_since_previous": datediff(
            "claim_date", F.max("claim_date").over(prior_frame)
        ),
    }


def compute_daily_trailing_stats(
    claims: DataFrame, lookback_days: int = 365
) -> DataFrame:
    """Return the claim count per customer and loss date, with statistics for the preceding ``lookback_days``.

    Claims are pre-aggregated by day, so each window partition has at most one row per calendar day.
    """
    df = claims.groupBy(*CUSTOMER_DAY).agg(
        count("*").alias("claims"), F.sum("claim_amount").alias("amount")
    )
    return df.withColumns(
        _build_trailing_stat_columns(col("claims"), col("amount"), lookback_days)
    ).drop("amount")


def with_trailing_stats(valid_df: DataFrame, lookback_days: int = 365) -> DataFrame:
    """Add the customer's claim count and total for the preceding ``lookback_days``, and days since their last claim.

    Non-skewed customers use a single window. Same-day claims are excluded from each other's statistics,
    so hot keys (fleet accounts) can look up daily statistics instead of being repartitioned by customer.
    """
    df = materialize(valid_df)
    stat_cols = _build_trailing_stat_columns(lit(1), col("claim_amount"), lookback_days)
    is_hot_key = build_hot_key_predicate(df, ["customer_id"])
    if is_hot_key is None:
        return df.withColumns(stat_cols)
    hot_key_df = df.filter(is_hot_key)
    daily_lookup = LookupTable(
        compute_daily_trailing_stats(hot_key_df, lookback_days).drop("claims"),
        CUSTOMER_DAY,
    )
    return (
        df.filter(~is_hot_key)
        .withColumns(stat_cols)
        .unionByName(daily_lookup.attach(hot_key_df))
    )
