"""Cluster policies into eight segments by age, risk and premium using k-means.

Lloyd's algorithm is initialized from the octants formed by splitting each feature at its mean. This
makes the result deterministic and never worse than that split; MLlib's Python API doesn't accept
initial centroids. Each iteration is a single aggregation that returns at most eight rows.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    expr,
    greatest,
    lit,
    log,
    stddev_pop,
    when,
)

from motorbook.files import Files
from motorbook.scratch import materialize

NUM_SEGMENTS = 8

_AXES = ("x", "y", "z")

Point = list[float]


def _feature_columns() -> list[Column]:
    log_premium = log(greatest(col("final_premium").cast("double"), lit(1.0)))
    return [col("age").cast("double"), col("risk_score").cast("double"), log_premium]


def _squared_distances(centroids: list[Point]) -> Column:
    """Build a single array expression of the squared distances from the row's point to each centroid."""
    distance_exprs = (
        " + ".join(
            f"({axis} - {value!r}D) * ({axis} - {value!r}D)"
            for axis, value in zip(_AXES, centroid)
        )
        for centroid in centroids
    )
    return expr(f"array({', '.join(distance_exprs)})")


def _nearest_centroid(centroids: list[Point]) -> Column:
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


@dataclass(frozen=True)
class SegmentationModel:
    """The feature scaling parameters and centroids needed to assign a new policy to a segment."""

    means: Point
    scales: Point
    centres: list[Point]

    def with_points(self, rated_df: DataFrame) -> DataFrame:
        scaling_params = zip(_AXES, _feature_columns(), self.means, self.scales)
        return rated_df.withColumns(
            {
                axis: (feature - mean) * scale
                for axis, feature, mean, scale in scaling_params
            }
        )

    def assign(self, rated_df: DataFrame) -> DataFrame:
        """Add a ``segment`` column to cleaned, rated policies."""
        return self.with_points(rated_df).select(
            *rated_df.columns, _nearest_centroid(self.centres).alias("segment")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        if not Files(spark).create(path, json.dumps(asdict(self))):
            raise FileExistsError(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SegmentationModel:
        return cls(**json.loads(Files(spark).read_text(path)))


def fit_segments(rated_df: DataFrame, tolerance: float = 0.01) -> SegmentationModel:
    """Run k-means until the fraction of policies that would be reassigned is at most ``tolerance``.

    Every iteration that reassigns a policy reduces the within-cluster variance, so this always converges.
    """
    scaling_aggs = [
        array(
            avg(feature), when(F.min(feature) < F.max(feature), 1 / stddev_pop(feature))
        )
        for feature in _feature_columns()
    ]
    means, scales = (
        [value or 0.0 for value in values]
        for values in zip(*rated_df.agg(*scaling_aggs).first())
    )
    scaled_df = SegmentationModel(means, scales, []).with_points(rated_df)
    points = materialize(scaled_df.groupBy(*_AXES).agg(count("*").alias("policies")))

    octant = sum((col(axis) > 0).cast("int") * 2**i for i, axis in enumerate(_AXES))
    centroids = [row.centre for row in _recompute_centroids(points, octant, octant)]
    if not centroids:
        return SegmentationModel(means, scales, [[0.0] * len(_AXES)])
    centroids = _seed_missing_centroids(points, centroids)
    segments = _recompute_centroids(points, _nearest_centroid(centroids), octant)
    while True:
        new_centroids = [row.centre for row in segments]
        segments = _recompute_centroids(
            points, _nearest_centroid(new_centroids), _nearest_centroid(centroids)
        )
        if sum(row.newcomers for row in segments) <= tolerance * sum(
            row.policies for row in segments
        ):
            return SegmentationModel(means, scales, centroids)
        centroids = new_centroids


def _recompute_centroids(
    points: DataFrame, segment: Column, previous_segment: Column
) -> list[Row]:
    """Return each segment's size, centroid and number of policies reassigned from other segments."""
    weight = col("policies")
    segments = (
        points.withColumn("segment", segment)
        .groupBy("segment")
        .agg(
            F.sum(weight).alias("policies"),
            F.sum(when(col("segment") != previous_segment, weight).otherwise(0)).alias(
                "newcomers"
            ),
            array(*[F.sum(col(axis) * weight) / F.sum(weight) for axis in _AXES]).alias(
                "centre"
            ),
        )
    )
    return sorted(segments.collect())


def _seed_missing_centroids(points: DataFrame, centroids: list[Point]) -> list[Point]:
    """Seed a centroid for each empty octant using the point farthest from its nearest centroid."""
    while len(centroids) < NUM_SEGMENTS:
        farthest = points.agg(
            F.max(array(array_min(_squared_distances(centroids)), *_AXES))
        ).first()[0]
        if not farthest or farthest[0] < 1e-18:
            break
        centroids = [*centroids, farthest[1:]]
    return centroids
