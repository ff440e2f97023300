"""Rank claims for fraud review using an anomaly score based on amount, timing and claim history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    desc,
    exp,
    greatest,
    lit,
    log,
    log1p,
    rint,
    size,
    stddev_pop,
    when,
    year,
)

from motorbook.operators.ordered import GlobalRanking
from motorbook.operators.skew import salted_join
from motorbook.reports.claims import CUSTOMER_DAY, compute_daily_trailing_stats
from motorbook.scratch import materialize

SIGNALS = ("size", "size_for_customer", "haste", "surge")


def compute_claim_signals(valid_claims: DataFrame) -> DataFrame:
    """Compute four log-scale signals per claim. Higher is more suspicious; null means not applicable.

    - ``size``: the claim amount.
    - ``size_for_customer``: the amount relative to the customer's trailing-year mean, smoothed with
      one claim at the global mean so that a sparse history isn't overweighted.
    - ``haste``: how improbable such a short gap since the customer's previous claim is.
    - ``surge``: the trailing-year claim count relative to the customer's usual frequency.

    The last two use the customer's own claim frequency over the years in which they have claims, so
    neither a large fleet account nor a mistyped year inflates them.
    """
    claims = materialize(
        valid_claims.select("claim_id", "customer_id", "claim_amount", "claim_date")
    )
    clamped_df = claims.withColumn("claim_amount", greatest("claim_amount", lit(0)))
    mean_amount = float(clamped_df.agg(avg("claim_amount")).first()[0] or 1)

    customer_window = Window.partitionBy("customer_id")
    claims_per_year = F.sum("claims").over(customer_window) / size(
        collect_set(year("claim_date")).over(customer_window)
    )
    history_df = salted_join(
        claims,
        compute_daily_trailing_stats(clamped_df).withColumn("yearly", claims_per_year),
        CUSTOMER_DAY,
    )

    log_amount = log("claim_amount")
    log_smoothed_mean = log(
        (col("prior_amount") + mean_amount) / (col("prior_claims") + 1)
    )
    gap_days = when(col("claims") > 1, 0).otherwise(col("days_since_previous"))
    return history_df.select(
        *claims.columns,
        log_amount.alias("size"),
        (log_amount - log_smoothed_mean).alias("size_for_customer"),
        (-log(1 - exp(-(gap_days + 1) * col("yearly") / 365))).alias("haste"),
        (log1p("prior_claims") - log1p("yearly")).alias("surge"),
    )


def rank_anomalies(valid_claims: DataFrame) -> DataFrame:
    """Return each claim with its ``anomaly_score``, ``main_signal`` and 1-based ``review_rank``.

    The score is the sum of the signals' positive z-scores, so several elevated signals count as much
    as one extreme one. Unusually small amounts and long gaps contribute nothing.
    """
    signals_df = materialize(compute_claim_signals(valid_claims))
    signal_stats = signals_df.agg(
        *[array(avg(name), stddev_pop(name)) for name in SIGNALS]
    ).first()
    clamped_z_scores = {
        name: greatest((col(name) - (mean or 0.0)) / max(stddev or 0.0, 1e-6), lit(0.0))
        for name, (mean, stddev) in zip(SIGNALS, signal_stats)
    }
    max_z_score = greatest(*clamped_z_scores.values())
    top_signals = [
        when((z_score == max_z_score) & (z_score > 0), name)
        for name, z_score in clamped_z_scores.items()
    ]
    score = rint(sum(clamped_z_scores.values()) * 10_000) / 10_000
    scored_df = signals_df.withColumns(
        {"anomaly_score": score, "main_signal": coalesce(*top_signals, lit("none"))}
    )
    return GlobalRanking(
        scored_df.drop(*SIGNALS), [desc("anomaly_score"), "claim_id"]
    ).with_place("review_rank")
