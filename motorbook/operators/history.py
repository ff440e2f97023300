"""Premium and risk score history for each policy, built from its amendment messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    last,
    lit,
    struct,
)

from motorbook.functions.columns import to_utc_date
from motorbook.operators.messages import EVENT_TIME_ORDER
from motorbook.operators.ordered import (
    with_window_measures,
    row_number_measure,
    lag_measure,
)
from motorbook.operators.skew import salted_join
from motorbook.scratch import materialize

_TRACKED_COLUMNS = ("base_premium", "final_premium", "risk_score")


def build_policy_versions(rated_messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per policy version and its validity period.

    Consecutive messages with the same tracked values form one version. Messages are ordered by event
    time, so late arrivals appear at the correct point in the history. ``rated_messages`` is scanned
    several times, so it should be materialized.
    """
    messages = with_window_measures(
        rated_messages.select("id", *EVENT_TIME_ORDER, *_TRACKED_COLUMNS),
        ["id"],
        EVENT_TIME_ORDER,
        probe=rated_messages,
        place=row_number_measure(),
        before=lag_measure(*_TRACKED_COLUMNS),
    )
    version_starts = messages.filter(
        ~struct(*_TRACKED_COLUMNS).eqNullSafe(col("before"))
    )
    # Each version start closes the previous version. One sentinel row per id closes the current version.
    end_sentinels = rated_messages.groupBy("id").agg((count("*") + 1).alias("place"))
    boundaries = with_window_measures(
        version_starts.select("id", "place", "sent_at", *_TRACKED_COLUMNS).unionByName(
            end_sentinels, allowMissingColumns=True
        ),
        ["id"],
        ["place"],
        probe=rated_messages,
        mark_no=row_number_measure(),
        opened=lag_measure("place", "sent_at", *_TRACKED_COLUMNS),
    )
    return boundaries.filter(col("mark_no") > 1).select(
        "id",
        (col("mark_no") - 1).cast("int").alias("version_no"),
        col("opened.sent_at").alias("valid_from"),
        col("sent_at").alias("valid_to"),
        *[f"opened.{name}" for name in _TRACKED_COLUMNS],
        (col("place") - col("opened.place")).alias("messages"),
    )


def join_ratings_as_of(
    claims: DataFrame, rated_messages: DataFrame, file_ratings: DataFrame
) -> DataFrame:
    """As-of join each claim to the premium and risk level in effect on the date of loss.

    Uses the latest of ``rated_messages`` sent by the end of that day (UTC), falling back to the
    customer's row in ``file_ratings``. Claims and ratings are pre-aggregated to one row per customer
    and day, so the window size is bounded by the number of days, even for a fleet account.
    """
    claims = materialize(claims.select("claim_id", "customer_id", "claim_date"))
    rating = struct(
        *EVENT_TIME_ORDER, "rated_from", "final_premium", "risk_level"
    ).alias("rating")
    ratings = (
        rated_messages.withColumn("rated_from", lit("topic"))
        .unionByName(
            file_ratings.withColumn("rated_from", lit("file")), allowMissingColumns=True
        )
        .select(
            col("id").alias("customer_id"),
            to_utc_date("sent_at").alias("claim_date"),
            rating,
        )
    )
    # File ratings have a null date, so they sort before every amendment.
    customer_window = Window.partitionBy("customer_id").orderBy(
        asc_nulls_first("claim_date")
    )
    effective_ratings = (
        ratings.unionByName(claims, allowMissingColumns=True)
        .groupBy("customer_id", "claim_date")
        .agg(F.max("rating").alias("rating"), count("claim_id").alias("claims"))
        .withColumn("rating", last("rating", ignorenulls=True).over(customer_window))
        .filter(col("claims") > 0)
    )
    return salted_join(claims, effective_ratings, ["customer_id", "claim_date"]).select(
        "claim_id",
        "customer_id",
        "claim_date",
        coalesce("rating.rated_from", lit("none")).alias("rated_from"),
        col("rating.msg_offset").alias("policy_offset"),
        "rating.final_premium",
        "rating.risk_level",
    )
