"""Data quality reports on the raw data and the effects of cleaning it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    explode,
    inline,
    isnan,
    isnull,
    length,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from motorbook.functions.columns import all_not_null, array_literal, coalesce_zero
from motorbook.functions.rating import DAMAGED, OLD_VEHICLE, STANDARD_TARIFF, Tariff
from motorbook.functions.values import normalise_text
from motorbook.operators.claims import (
    CLAIM_ORDER,
    aggregate_claims_by_customer,
    deduplicate_claims,
    get_known_customers,
)
from motorbook.operators.merging import diff_by_key
from motorbook.operators.policies import deduplicate_policies, with_rating
from motorbook.operators.survivors import first_row_agg, find_duplicate_rows
from motorbook.schemas import CLAIM, POLICY, TOTAL, TableSchema


def _count_rows_by_stage(df: DataFrame, **counts: Column) -> DataFrame:
    totals = df.agg(
        *[coalesce_zero(count).alias(stage) for stage, count in counts.items()]
    )
    return totals.unpivot([], list(counts), "stage", "row_count")


def policy_funnel(policies: DataFrame) -> DataFrame:
    """Count the rows after each policy cleaning stage, cleaning only once. Null ids count as a single id."""
    cleaned_counts = _count_rows_by_stage(
        deduplicate_policies(policies),
        policies_deduplicated=F.count("*"),
        policies_clean=count_if(all_not_null(POLICY.required_names)),
    )
    return _count_rows_by_stage(policies, policies_raw=F.count("*")).union(
        cleaned_counts
    )


def claims_funnel(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Count the rows after each stage of the claims job, cleaning only once."""
    customer_counts = (
        deduplicate_claims(claims)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("ids"),
            count_if(all_not_null(CLAIM.required_names)).alias("clean"),
        )
        .join(
            get_known_customers(policies).withColumn("is_known", lit(True)),
            "customer_id",
            "left",
        )
    )
    valid_count = when(col("is_known"), col("clean"))
    cleaned_counts = _count_rows_by_stage(
        customer_counts,
        claims_deduplicated=F.sum("ids"),
        claims_clean=F.sum("clean"),
        claims_valid=F.sum(valid_count),
        customers_with_claims=count_if(valid_count > 0),
    )
    return _count_rows_by_stage(claims, claims_raw=F.count("*")).union(cleaned_counts)


def policy_conflicts(
    policies: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Report ids with conflicting duplicates, their differing columns, and their premium and risk score ranges.

    An id is flagged ``lost`` if it has a complete record but deduplication keeps an incomplete one.
    """
    is_complete = col("is_complete")
    variants = (
        find_duplicate_rows(policies, "id")
        .groupBy(*POLICY.names)
        .count()
        .withColumn("is_complete", all_not_null(POLICY.required_names))
        .withColumn("price", when(is_complete, tariff.final_premium()))
        .withColumn("score", when(is_complete, tariff.risk_score()))
    )
    differing_columns = [
        when(
            (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1),
            name,
        )
        for name in POLICY.value_names
    ]
    retained_row = first_row_agg(POLICY.value_names, ["is_complete"])
    summary = variants.groupBy("id").agg(
        F.sum("count").alias("copies"),
        F.count("*").alias("variants"),
        array_compact(array(*differing_columns)).alias("differing_columns"),
        F.min("price").alias("min_final_premium"),
        F.max("price").alias("max_final_premium"),
        F.min("score").alias("min_risk_score"),
        F.max("score").alias("max_risk_score"),
        (bool_or(is_complete) & ~retained_row["is_complete"]).alias("lost"),
    )
    return summary.filter(col("variants") > 1)


def claim_conflicts(claims: DataFrame) -> DataFrame:
    """Report claims filed by multiple branches or with conflicting values, with the amounts involved."""
    duplicates = find_duplicate_rows(claims, "claim_id").withColumn(
        "is_complete", all_not_null(CLAIM.names)
    )
    retained_row = first_row_agg(CLAIM_ORDER, ["is_complete"])
    summary = duplicates.groupBy("claim_id").agg(
        F.count("*").alias("copies"),
        count_distinct(struct(*CLAIM.value_names)).alias("variants"),
        sort_array(collect_set("source_rank")).alias("source_ranks"),
        F.min("claim_amount").alias("min_amount"),
        F.max("claim_amount").alias("max_amount"),
        when(retained_row["is_complete"], retained_row["claim_amount"]).alias(
            "kept_amount"
        ),
        (bool_or("is_complete") & ~retained_row["is_complete"]).alias("lost"),
    )
    return summary.filter((col("variants") > 1) | (size("source_ranks") > 1))


def unpriced_claimants(
    clean_claims: DataFrame, policies: DataFrame, served_premium: DataFrame
) -> DataFrame:
    """Report customers with claims but no premium or risk row, and whether they were ever priced."""
    is_priced = all_not_null(POLICY.required_names).alias("is_priced")
    known_customers = deduplicate_policies(policies).select(
        col("id").alias("customer_id"), is_priced
    )
    served_customers = served_premium.select(
        col("id").alias("customer_id"), lit(True).alias("was_served")
    )
    return (
        aggregate_claims_by_customer(clean_claims)
        .join(known_customers, "customer_id", "left")
        .filter(~col("is_priced").eqNullSafe(True))
        .join(served_customers, "customer_id", "left")
        .select(
            "customer_id",
            when(isnull("is_priced"), "no_policy")
            .otherwise("incomplete_policy")
            .alias("reason"),
            "claims",
            col("total_claim_amount").alias("claim_total"),
            "first_date",
            "last_date",
            col("was_served").isNotNull().alias("once_priced"),
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count, top value frequency, range and maximum length.

    All columns are profiled in one scan and one large shuffle. They must be numeric or string columns.
    """

    def to_value_struct(name: str, data_type: str) -> Column:
        target_type = {"string": "string", "int": "bigint", "bigint": "bigint"}.get(
            data_type, "double"
        )
        typed_fields = [
            (col(name) if field_type == target_type else lit(None))
            .cast(field_type)
            .alias(f"as_{field_type}")
            for field_type in ("string", "bigint", "double")
        ]
        return struct(lit(name).alias("column_name"), *typed_fields)

    value_counts = (
        df.select(inline(array(*[to_value_struct(*column) for column in df.dtypes])))
        .groupBy("column_name", "as_string", "as_bigint", "as_double")
        .count()
    )
    all_columns = df.sparkSession.range(1).select(
        explode(array_literal(df.columns)).alias("column_name")
    )
    numeric_value = coalesce(col("as_bigint").cast("double"), "as_double")
    is_not_null = numeric_value.isNotNull() | col("as_string").isNotNull()
    non_nan_value = when(~isnan(numeric_value), numeric_value)
    return (
        value_counts.unionByName(all_columns, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            coalesce_zero(F.sum(when(~is_not_null, col("count")))).alias("null_count"),
            count_if(is_not_null).alias("distinct_count"),
            coalesce_zero(F.max(when(is_not_null, col("count")))).alias("top_count"),
            F.min(non_nan_value).alias("min_value"),
            F.max(non_nan_value).alias("max_value"),
            F.max(length("as_string")).alias("max_length"),
        )
    )


def find_near_misses(
    clean_policies: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Find policies that miss a rule only because of case or whitespace, with original and corrected ratings."""

    def is_near_match(name: str, expected: str) -> Column:
        return (col(name) != expected) & (
            normalise_text(col(name)) == normalise_text(lit(expected))
        )

    age_missed = col("vehicle_age_missed")
    damage_missed = col("damage_missed")
    near_misses = clean_policies.withColumns(
        {
            "vehicle_age_missed": is_near_match("vehicle_age", OLD_VEHICLE),
            "damage_missed": is_near_match("vehicle_damage", DAMAGED),
        }
    ).filter(age_missed | damage_missed)
    corrected = with_rating(near_misses, tariff).withColumns(
        {
            "vehicle_age": when(age_missed, OLD_VEHICLE).otherwise(col("vehicle_age")),
            "vehicle_damage": when(damage_missed, DAMAGED).otherwise(
                col("vehicle_damage")
            ),
        }
    )
    return corrected.select(
        "id",
        age_missed,
        damage_missed,
        "final_premium",
        tariff.final_premium().alias("corrected_premium"),
        "risk_level",
        tariff.risk_level(tariff.risk_score()).alias("corrected_level"),
    )


def serving_drift(
    stored_df: DataFrame, fresh_df: DataFrame, table_schema: TableSchema
) -> DataFrame:
    """Report stale, missing or orphaned keys in a serving table, which can drift because loads are insert-only."""
    return (
        diff_by_key(stored_df, fresh_df, table_schema)
        .filter(col("finding") != "equal")
        .select(
            lit(table_schema.name).alias("table_name"),
            col(table_schema.key).alias("id"),
            "finding",
            col("stored")[table_schema.amount].cast(TOTAL).alias("stored_value"),
            col("fresh")[table_schema.amount].cast(TOTAL).alias("fresh_value"),
        )
    )
