"""Write valid and quarantined rows to separate tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from motorbook.errors import require_settings
from motorbook.files import escape_glob
from motorbook.operators.quarantine import classify_claims, classify_policies


@dataclass(frozen=True)
class QuarantineResult:
    """The valid and quarantined output tables. Each input row appears in exactly one of them."""

    kept: DataFrame
    quarantined: DataFrame


def quarantine_policies(policies: DataFrame, folder: str) -> QuarantineResult:
    """Write the clean policies and the rejected rows, with rejection reasons, to a new folder."""
    return _write_split_tables(classify_policies(policies), folder)


def quarantine_claims(
    claims: DataFrame, policies: DataFrame, folder: str
) -> QuarantineResult:
    """Write the valid claims and the rejected rows, with rejection reasons, to a new folder."""
    return _write_split_tables(classify_claims(claims, policies), folder)


def _write_split_tables(classified_df: DataFrame, folder: str) -> QuarantineResult:
    """Write the ``table=kept`` and ``table=quarantined`` partitions in a single pass."""
    require_settings(folder=folder)
    partition_expr = when(isnull("reason"), "kept").otherwise("quarantined")
    labelled_df = classified_df.withColumn("table", partition_expr)
    labelled_df.write.partitionBy("table").parquet(folder)
    written_df = classified_df.sparkSession.read.schema(labelled_df.schema).parquet(
        escape_glob(folder)
    )
    return QuarantineResult(
        kept=written_df.filter(col("table") == "kept").drop("table", "reason"),
        quarantined=written_df.filter(col("table") == "quarantined").drop("table"),
    )
