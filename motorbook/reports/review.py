"""Reports that flag claims and customers for fraud review and audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lag, lead, least, when, year

from motorbook.functions.columns import integer_divide
from motorbook.operators.claims import filter_known_customer_claims
from motorbook.operators.components import connected_components
from motorbook.operators.ordered import with_window_measures, lag_measure, running_sum
from motorbook.operators.skew import PIECE, LookupTable, salted_join
from motorbook.operators.survivors import find_duplicate_rows
from motorbook.schemas import PRICE, TOTAL
from motorbook.scratch import materialize


def _filter_positive_claims(valid_claims: DataFrame) -> DataFrame:
    """Keep claims with a positive amount, excluding recoveries and zero entries."""
    return valid_claims.filter(col("claim_amount") > 0)


def _find_duplicate_candidates(claims: DataFrame, days: int) -> DataFrame:
    """Keep claims that have another claim with the same customer and amount within ``days`` before or after.

    This needs no extra shuffle after the customer check. All claims of a fleet account are kept, because
    the check may have put a claim and its duplicate in different salt buckets.
    """
    window = Window.partitionBy("customer_id", PIECE, "claim_amount").orderBy(
        "claim_date"
    )
    days_since_previous = datediff("claim_date", lag("claim_date").over(window))
    days_until_next = datediff(lead("claim_date").over(window), "claim_date")
    with_gaps = claims.withColumn("_gap", least(days_since_previous, days_until_next))
    return with_gaps.filter((col("_gap") <= days) | (col(PIECE) > 0)).drop(
        "_gap", PIECE
    )


def find_suspected_duplicates(
    valid_claims: DataFrame, days: int = 7, probe: DataFrame | None = None
) -> DataFrame:
    """Find claims dated within ``days`` after a claim with the same customer and amount but a different id.

    See ``with_window_measures`` for ``probe``; the raw claims are a good choice. If the claims still have
    the ``PIECE`` column from the customer check, only duplicate candidates are reshuffled.
    """
    claims = _filter_positive_claims(valid_claims).drop("claim_status")
    with_previous = with_window_measures(
        _find_duplicate_candidates(claims, days) if PIECE in claims.columns else claims,
        ["customer_id", "claim_amount"],
        ["claim_date", "claim_id"],
        probe,
        previous=lag_measure("claim_id", "claim_date", "branch"),
    )
    return with_previous.select(
        "claim_id",
        "customer_id",
        "claim_amount",
        col("previous.claim_id").alias("previous_claim_id"),
        datediff("claim_date", "previous.claim_date").alias("days_apart"),
        (col("branch") != col("previous.branch")).alias("other_branch"),
    ).filter(col("days_apart") <= days)


def find_outliers(valid_claims: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Find claims whose amount exceeds Q3 + ``iqr_multiplier`` * IQR for their branch and year.

    The quartiles are exact. They are computed from cumulative counts over each group's distinct amounts,
    so no task holds all of a group's values in memory.
    """
    group_keys = ["branch", "claim_year"]
    claims = materialize(
        _filter_positive_claims(valid_claims).select(
            "claim_id",
            "customer_id",
            "branch",
            year("claim_date").alias("claim_year"),
            "claim_amount",
        )
    )
    amount_counts = claims.groupBy(*group_keys, "claim_amount").count()
    ranked = with_window_measures(
        amount_counts, group_keys, ["claim_amount"], reached=running_sum("count")
    )
    group_sizes = LookupTable(
        claims.groupBy(*group_keys).agg(count("*").alias("size")), group_keys
    )

    def quartile(number: int) -> Column:
        return F.min(
            when(col("reached") * 4 >= col("size") * number, col("claim_amount"))
        )

    upper_fence = (quartile(3) + (quartile(3) - quartile(1)) * iqr_multiplier).cast(
        PRICE
    )
    fences = LookupTable(
        group_sizes.attach(ranked).groupBy(*group_keys).agg(upper_fence.alias("fence")),
        group_keys,
    )
    return (
        fences.attach(claims)
        .filter(col("claim_amount") > col("fence"))
        .select(*claims.columns, "fence")
    )


def draw_audit_sample(
    valid_claims: DataFrame, interval: int = 500_000, start: int = 250_000
) -> DataFrame:
    """Draw a monetary-unit sample: the claims at which a branch's running total reaches a sampling point.

    Sampling points fall at ``start`` and then every ``interval``, so larger claims are more likely
    to be selected and the sample is deterministic.
    """
    if not 0 < start <= interval:
        raise ValueError("the first point must lie within the first interval")

    def count_points_up_to(amount: Column) -> Column:
        return integer_divide(amount.cast("bigint") + (interval - start), interval)

    claims = _filter_positive_claims(valid_claims).select(
        "claim_id", "branch", "claim_date", "claim_amount"
    )
    totals = with_window_measures(
        claims,
        ["branch"],
        ["claim_date", "claim_id"],
        reached=running_sum("claim_amount"),
    )
    hits = count_points_up_to(col("reached")) - count_points_up_to(
        col("reached") - col("claim_amount")
    )
    return totals.select(
        "claim_id",
        "branch",
        "claim_amount",
        col("reached").cast(TOTAL).alias("running_amount"),
        hits.cast("int").alias("hits"),
    ).filter(col("hits") > 0)


def linked_customers(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Group known customers into connected components linked by shared claim ids.

    Each customer on a shared claim gets an edge only to that claim's lowest customer id, which connects
    them all without generating every pair.
    """
    # Duplicate claim ids are rare, so filtering to them first keeps the downstream steps small.
    duplicates = materialize(
        find_duplicate_rows(
            claims.select("claim_id", "customer_id"), "claim_id"
        ).distinct()
    )
    claim_customers = materialize(filter_known_customer_claims(duplicates, policies))
    edges = materialize(
        salted_join(claim_customers, _find_shared_claims(claim_customers), ["claim_id"])
    )
    components = connected_components(edges, "customer_id", "lowest").toDF(
        "customer_id", "group_id", "group_size"
    )
    return components.join(
        edges.groupBy("customer_id").agg(count("*").alias("shared_claims")),
        "customer_id",
    )


def _find_shared_claims(claim_customers: DataFrame) -> DataFrame:
    customer_id_ranges = claim_customers.groupBy("claim_id").agg(
        F.min("customer_id").alias("lowest"), F.max("customer_id").alias("highest")
    )
    return customer_id_ranges.filter(col("lowest") < col("highest")).drop("highest")
