"""Evaluate predictions against the ``label`` of held-out rows and compare them with a constant baseline."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    greatest,
    lit,
    log,
    when,
)

EvaluationMetrics = dict[str, float | None]


def chance_quality(
    held_out: DataFrame, probability: Column, baseline: float
) -> EvaluationMetrics:
    """Compute log loss and ROC AUC. The AUC is approximated from 1,001 probability bins."""

    def sum_log_loss(prediction: Column) -> Column:
        likelihood = when(col("label") == 1, prediction).otherwise(1 - prediction)
        return F.sum(-log(greatest(likelihood, lit(1e-15))))

    binned_df = held_out.groupBy(floor(probability * 1000).alias("bin")).agg(
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
        sum_log_loss(probability).alias("log_loss"),
        sum_log_loss(lit(baseline)).alias("baseline_log_loss"),
    )
    bins = sorted(binned_df.collect())
    positives = negatives = concordant_pairs = 0
    for row in bins:
        concordant_pairs += row.positives * (negatives + row.negatives / 2)
        positives = positives + row.positives
        negatives = negatives + row.negatives
    n_rows = positives + negatives
    n_pairs = positives * negatives
    losses = {
        name: math.fsum(row[name] for row in bins) / n_rows if n_rows else None
        for name in ("log_loss", "baseline_log_loss")
    }
    return {
        "rows": n_rows,
        **losses,
        "roc_area": concordant_pairs / n_pairs if n_pairs else None,
    }


def amount_quality(
    held_out: DataFrame, amount: Column, baseline: float
) -> EvaluationMetrics:
    """Compute the mean squared error on the log scale. The label and baseline are already log-transformed."""
    metrics_df = held_out.agg(
        count("*").alias("rows"),
        avg((log(amount) - col("label")) ** 2).alias("squared_log_error"),
        avg((lit(baseline) - col("label")) ** 2).alias("baseline_squared_log_error"),
    )
    return metrics_df.first().asDict()
