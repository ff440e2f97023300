"""Compute each customer's no-claim bonus and renewal premium from their claim history."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from motorbook.errors import require_settings
from motorbook.functions.columns import array_literal, coalesce_zero
from motorbook.schemas import PRICE, Field, TableSchema
from motorbook.sources.csv_files import overwrite_result, read_written_result

RENEWAL = TableSchema(
    "renewal",
    (
        Field("id", "bigint", required=True),
        Field("Final_Premium", PRICE, required=True),
        Field("Claims", "bigint", required=True),
        Field("Other_Claims", "bigint", required=True),
        Field("Bonus_Level", "int", required=True),
        Field("Renewal_Premium", PRICE, required=True),
    ),
    amount="renewal_premium",
)


@dataclass(frozen=True)
class BonusScale:
    """No-claim bonus levels and their discounts.

    Customers start ``first_year`` at level 0. They gain ``up`` levels per claim-free year and lose
    ``down`` levels per claim. ``discounts`` holds each level's discount as a fraction of the premium.
    """

    first_year: int
    last_year: int
    up: int = 1
    down: int = 2
    discounts: tuple[Decimal, ...] = tuple(Decimal(level) / 10 for level in range(6))

    def __post_init__(self) -> None:
        if self.first_year > self.last_year or not self.discounts:
            raise ValueError("a bonus scale needs at least one year and one level")

    @property
    def years(self) -> range:
        return range(self.first_year, self.last_year + 1)

    def next_level(self, level: Column, claim_count: Column) -> Column:
        unclamped_level = when(claim_count == 0, level + self.up).otherwise(
            level - self.down * claim_count
        )
        return least(
            greatest(unclamped_level, lit(0)), lit(len(self.discounts) - 1)
        ).cast("int")


def compute_renewals(
    premiums: DataFrame, clean_claims: DataFrame, scale: BonusScale
) -> DataFrame:
    """Return each policy's claim counts, bonus level and discounted premium.

    ``claims`` covers the scale's years and ``other_claims`` covers the rest. Only non-rejected claims
    with a positive amount are counted. Claims are aggregated to one row per customer before the join,
    so fleet accounts do not cause skew.
    """
    claim_year = F.year("claim_date")
    claim_counts = (
        clean_claims.filter(
            (col("claim_amount") > 0) & (col("claim_status") != "Rejected")
        )
        .groupBy(col("customer_id").alias("id"))
        .agg(
            array(*(count_if(claim_year == year) for year in scale.years)).alias(
                "by_year"
            ),
            count_if(claim_year.between(scale.first_year, scale.last_year)).alias(
                "claims"
            ),
            count("*").alias("all_claims"),
        )
    )
    yearly_counts = coalesce("by_year", array_literal([0] * len(scale.years), "bigint"))
    discount = array_literal(map(str, scale.discounts)).cast("array<decimal(11,10)>")[
        col("bonus_level")
    ]
    return (
        premiums.join(claim_counts, "id", "left")
        .withColumn("bonus_level", aggregate(yearly_counts, lit(0), scale.next_level))
        .select(
            "id",
            "final_premium",
            coalesce_zero("claims").alias("claims"),
            coalesce_zero(col("all_claims") - col("claims")).alias("other_claims"),
            "bonus_level",
            F.round(col("final_premium") * (1 - discount), 2)
            .cast(PRICE)
            .alias("renewal_premium"),
        )
    )


def write_renewals(
    premiums: DataFrame, clean_claims: DataFrame, scale: BonusScale, output: str
) -> DataFrame:
    """Overwrite ``output`` with the renewals as CSV with a header, and return the written rows."""
    require_settings(output=output)
    overwrite_result(compute_renewals(premiums, clean_claims, scale), output, RENEWAL)
    return read_written_result(premiums.sparkSession, output, RENEWAL)
