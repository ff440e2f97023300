"""Generalized linear models on rating factors for offer response, claim propensity and claim severity.

Examples with identical factor values are pre-aggregated into one weighted cell, so L-BFGS iterates
over sparse cells rather than the full portfolio. The result is a rating table with a coefficient for
each observed level, which scores rows with native Spark expressions. Null and unseen values have no effect.
"""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    lit,
    map_from_arrays,
    try_element_at,
)

from motorbook.files import Files
from motorbook.functions.columns import array_literal
from motorbook.models.evaluation import (
    EvaluationMetrics,
    amount_quality,
    chance_quality,
)
from motorbook.operators.skew import salted_join
from motorbook.scratch import materialize

log = logging.getLogger(__name__)

_POLICY_FACTORS = {
    "age_band": "floor(age / 5)",
    "senior": "age > 60",
    "gender": "gender",
    "licensed": "driving_license",
    "region": "region_code",
    "channel": "policy_sales_channel",
    "insured": "previously_insured",
    "vehicle_age": "vehicle_age",
    "damage": "vehicle_damage",
    "damaged_uninsured": "vehicle_damage = 'Yes' AND previously_insured = 0",
    "premium_band": "floor(2 * ln(greatest(double(annual_premium), 1)))",
}
_CLAIM_FACTORS = {**_POLICY_FACTORS, "branch": "branch", "year": "year(claim_date)"}

MAX_ITERATIONS = 1000
_CELLS_PER_TASK = 250_000

# Bound the intercept, because the log odds are infinite when all labels are identical.
_MAX_INTERCEPT = 30.0

# Ridge penalty in units of examples. It shrinks the coefficients of rare levels and weakens as the data grows.
_PRIOR_WEIGHT = 15.0


@dataclass(frozen=True)
class Target:
    """A prediction target. ``label`` is a SQL expression that is null for rows unusable for training."""

    label: str
    output: str
    factors: Mapping[str, str]
    is_chance: bool


RESPONSE = Target(
    "CASE WHEN response IN (0, 1) THEN response END",
    "probability",
    _POLICY_FACTORS,
    True,
)
PROPENSITY = Target("claimed", "probability", _POLICY_FACTORS, True)
SEVERITY = Target("ln(claim_amount)", "predicted_amount", _CLAIM_FACTORS, False)


@dataclass(frozen=True)
class RatingTable:
    """A fitted model holding each factor level's additive effect on the log odds or log amount."""

    target: Target
    intercept: float
    effects: Mapping[str, Mapping[str, float]]
    converged: bool = True

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the prediction column to cleaned rows."""
        factor_cols = {
            factor: F.expr(self.target.factors[factor]) for factor in self.effects
        }
        linear_predictor = lit(self.intercept)
        for (factor, levels), (_, level_type) in zip(
            self.effects.items(), rows.select(*factor_cols.values()).dtypes
        ):
            typed_levels = array_literal(levels).cast(f"array<{level_type}>")
            effect_map = map_from_arrays(
                typed_levels, array_literal(levels.values(), "double")
            )
            linear_predictor += coalesce(
                try_element_at(effect_map, factor_cols[factor]), lit(0.0)
            )
        prediction = (
            1 / (1 + exp(-linear_predictor))
            if self.target.is_chance
            else exp(linear_predictor)
        )
        return rows.withColumn(self.target.output, prediction)

    def save(self, spark: SparkSession, path: str) -> None:
        if not Files(spark).create(path, json.dumps(asdict(self), indent=1)):
            raise FileExistsError(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RatingTable:
        payload = json.loads(Files(spark).read_text(path))
        return cls(Target(**payload.pop("target")), **payload)


@dataclass(frozen=True)
class TrainingResult:
    """The fitted model, all rows with their prediction and ``held_out`` flag, and the holdout metrics."""

    model: RatingTable
    scored: DataFrame
    quality: EvaluationMetrics


def train_response(clean_policies: DataFrame, path: str) -> TrainingResult:
    """Model the probability that a policyholder accepts an offer."""
    return train(clean_policies, "id", RESPONSE, path)


def train_propensity(
    clean_policies: DataFrame, clean_claims: DataFrame, path: str
) -> TrainingResult:
    """Model the probability that a policy has at least one claim."""
    claimants = (
        clean_claims.select(col("customer_id").alias("id"))
        .distinct()
        .withColumn("claimed", lit(True))
    )
    return train(
        clean_policies.join(claimants, "id", "left").fillna({"claimed": False}),
        "id",
        PROPENSITY,
        path,
    )


def train_severity(
    clean_policies: DataFrame,
    clean_claims: DataFrame,
    path: str,
    probe: DataFrame | None = None,
) -> TrainingResult:
    """Model the geometric mean claim amount. See ``salted_join`` for ``probe``."""
    losses = clean_claims.filter(col("claim_amount") > 0).drop(
        "claim_status", "source_rank"
    )
    policies = clean_policies.withColumnRenamed("id", "customer_id").drop(
        "vintage", "response"
    )
    return train(
        salted_join(losses, policies, ["customer_id"], probe=probe),
        "customer_id",
        SEVERITY,
        path,
    )


def train(
    rows: DataFrame, customer_col: str, target: Target, path: str
) -> TrainingResult:
    """Fit a model and save it to a new JSON file.

    Every fifth customer is held out, so no customer appears in both the training and holdout sets.
    """
    split_df = materialize(rows).withColumn("held_out", col(customer_col) % 5 == 0)
    labelled_df = split_df.withColumn(
        "label", F.expr(target.label).cast("double")
    ).dropna(subset="label")
    cells = materialize(
        labelled_df.filter(~col("held_out"))
        .groupBy(
            *[F.expr(expr).alias(factor) for factor, expr in target.factors.items()]
        )
        .agg(count("*").alias("examples"), avg("label").alias("label"))
    )
    weight = col("examples")
    n_cells, n_examples, label_sum = cells.agg(
        count("*"), F.sum(weight), F.sum(col("label") * weight)
    ).first()
    model = (
        _fit(cells, n_cells, n_examples, target)
        if n_examples
        else RatingTable(target, 0.0, {})
    )
    if not model.converged:
        log.warning(
            "the fit for %s did not converge within %d iterations", path, MAX_ITERATIONS
        )
    model.save(rows.sparkSession, path)

    evaluate = chance_quality if target.is_chance else amount_quality
    baseline = label_sum / n_examples if n_examples else 0.5
    metrics = evaluate(
        model.score(labelled_df.filter("held_out")), col(target.output), baseline
    )
    log.info("stored a model in %s; on held-out rows: %s", path, metrics)
    return TrainingResult(model, model.score(split_df), metrics)


def _fit(
    cells: DataFrame, n_cells: int, n_examples: int, target: Target
) -> RatingTable:
    level_cols = [
        F.expr(f"'{factor}=' || string({factor})") for factor in target.factors
    ]
    training_df = cells.select(
        array_compact(array(*level_cols)).alias("levels"), "examples", "label"
    )
    if target.is_chance:
        training_df = training_df.selectExpr(
            "levels",
            "stack(2, examples * label, 1D, examples * (1 - label), 0D) AS (examples, label)",
        ).filter("examples > 0")
    levels = sorted(
        level for (level,) in training_df.select(explode("levels")).distinct().collect()
    )

    vectorizer = CountVectorizerModel.from_vocabulary(
        levels, inputCol="levels", outputCol="features"
    )
    estimator = (
        LogisticRegression(family="binomial")
        if target.is_chance
        else LinearRegression(solver="l-bfgs")
    )
    estimator.setParams(
        weightCol="examples",
        regParam=_PRIOR_WEIGHT / n_examples,
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    # Each iteration is a Spark job, so size partitions by workload. Sorting keeps floating-point sums reproducible.
    partitioned_df = training_df.repartition(
        math.ceil(n_cells / _CELLS_PER_TASK), "levels"
    )
    features_df = (
        vectorizer.transform(partitioned_df.sortWithinPartitions("levels", "label"))
        .drop("levels")
        .persist()
    )
    try:
        model = estimator.fit(features_df)
    finally:
        features_df.unpersist()

    effects: dict[str, dict[str, float]] = {}
    for level, coefficient in zip(levels, model.coefficients.toArray().tolist()):
        factor, _, value = level.partition("=")
        effects.setdefault(factor, {})[value] = coefficient
    intercept = min(max(model.intercept, -_MAX_INTERCEPT), _MAX_INTERCEPT)
    return RatingTable(
        target, intercept, effects, model.summary.totalIterations < MAX_ITERATIONS
    )
