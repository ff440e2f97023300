"""Row numbers, running aggregates and lags over groups that are too large for one task.

A standard window sorts each group in a single task. Here the rows are first split into evenly sized
range partitions, so a large group spans many of them, and the window runs within each partition.
Only a partition's last group can continue into the next, so the carry-over state is one row per
partition regardless of data size. Every range boundary is a row of the data, so non-empty
partitions have consecutive ids starting at 0.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from motorbook.functions.columns import array_literal
from motorbook.operators.skew import build_hot_key_predicate
from motorbook.scratch import materialize
from motorbook.session import get_shuffle_partitions


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be evaluated across range partitions.

    ``within`` computes the partition-local value. ``hand_over`` computes the carry-over for the next
    partition from the group's last row in each partition so far. ``combine`` merges the two.
    """

    within: Callable[[WindowSpec], Column]
    hand_over: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def running_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the cumulative sum within a group, including the current row."""
    return WindowMeasure(
        lambda window: F.sum(value).over(_cumulative_frame(window)),
        lambda local, carry_window: F.sum(local).over(_cumulative_frame(carry_window)),
        lambda local, carry: coalesce(local + carry, local, carry),
    )


def running_max(value: Column | str) -> WindowMeasure:
    """Return a measure for the cumulative maximum within a group, including the current row."""
    return WindowMeasure(
        lambda window: F.max(value).over(_cumulative_frame(window)),
        lambda local, carry_window: F.max(local).over(_cumulative_frame(carry_window)),
        greatest,
    )


def row_number_measure() -> WindowMeasure:
    """Return a measure for the 1-based row number within a group."""
    return running_sum(lit(1))


def lag_measure(*columns: str) -> WindowMeasure:
    """Return a measure for the previous row's ``columns`` as a struct, null for a group's first row."""
    values = struct(*columns)
    return WindowMeasure(
        lambda window: lag(values).over(window),
        lambda local, carry_window: values,
        coalesce,
    )


def with_window_measures(
    rows: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[Column | str],
    probe: DataFrame | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure to ``rows``. ``order`` must be unique within a group.

    If groups are usually small, pass a cheap DataFrame with a similar key distribution as ``probe``.
    When it has no hot keys, a standard window is used, which needs only one shuffle.
    """
    if probe is not None and build_hot_key_predicate(probe, group_keys) is None:
        group_window = Window.partitionBy(*group_keys).orderBy(*order)
        return rows.withColumns(
            {name: measure.within(group_window) for name, measure in measures.items()}
        )
    return _carry_across_partitions(
        _slice(rows, group_keys, order, measures), group_keys, measures
    ).select(*rows.columns, *measures)


def _slice(
    rows: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[Column | str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    """Compute partition-local measures, materializing them so the range boundaries can't change."""
    local_window = Window.partitionBy("_slice", *group_keys).orderBy(*order)
    return materialize(
        rows.repartitionByRange(*group_keys, *order)
        .withColumn("_slice", spark_partition_id())
        .repartitionById(get_shuffle_partitions(rows.sparkSession), "_slice")
        .withColumns(
            {name: measure.within(local_window) for name, measure in measures.items()}
        )
        .withColumn("_is_last", lead(lit(False), 1, True).over(local_window))
    )


def _carry_across_partitions(
    partitioned: DataFrame,
    group_keys: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    group_struct = struct(lit(0).alias("_all"), *group_keys)
    last_rows = (
        partitioned.filter("_is_last")
        .groupBy("_slice")
        .agg(max_by(struct(*partitioned.columns), group_struct).alias("last"))
        .select("last.*")
    )
    carry_window = Window.partitionBy(*group_keys).orderBy("_slice")
    carry_columns = [
        m.hand_over(col(name), carry_window).alias(name) for name, m in measures.items()
    ]
    carry_rows = last_rows.select(
        (col("_slice") + 1).alias("_into"),
        group_struct.alias("_group"),
        struct(*carry_columns).alias("_carried"),
    )

    join_condition = (col("_slice") == col("_into")) & (group_struct == col("_group"))
    combined = {
        name: m.combine(col(name), col(f"_carried.{name}"))
        for name, m in measures.items()
    }
    return partitioned.join(broadcast(carry_rows), join_condition, "left").withColumns(
        combined
    )


class GlobalRanking:
    """Exact 1-based global row numbers, computed with one range sort and no window.

    Each task assigns consecutive row ids within its partition. Per-partition counts then give the
    offsets that convert row ids to global row numbers.
    """

    def __init__(self, rows: DataFrame, order: Sequence[Column | str]):
        id_columns = {
            "_slice": spark_partition_id(),
            "_stamp": monotonically_increasing_id(),
        }
        self._columns = rows.columns
        self._stamped = materialize(
            rows.repartitionByRange(*order)
            .sortWithinPartitions(*order)
            .withColumns(id_columns)
        )
        stats = self._stamped.groupBy("_slice").agg(count("*"), F.max("_stamp"))
        stats_by_partition = {
            partition_id: (size, max_row_id)
            for partition_id, size, max_row_id in stats.collect()
        }
        sizes, max_row_ids = zip(
            *(
                stats_by_partition.get(partition_id, (0, 0))
                for partition_id in range(max(stats_by_partition, default=0) + 1)
            )
        )
        self._last_places = list(accumulate(sizes))
        self._shifts = [
            row_number - row_id
            for row_number, row_id in zip(self._last_places, max_row_ids)
        ]
        self.size = sum(sizes)

    def with_place(self, name: str) -> DataFrame:
        offsets = array_literal(self._shifts, "bigint")
        return self._stamped.select(
            *self._columns, (col("_stamp") + offsets[col("_slice")]).alias(name)
        )

    def between(self, first: int, last: int) -> DataFrame:
        """Return rows numbered ``first`` to ``last`` inclusive. A row id filter lets the scan skip the rest."""
        bounds = [max(first, 1), min(last, self.size)]
        if bounds[0] > bounds[1]:
            return self._stamped.select(*self._columns).limit(0)
        row_id_bounds = [
            bound - self._shifts[bisect_left(self._last_places, bound)]
            for bound in bounds
        ]
        return self._stamped.filter(col("_stamp").between(*row_id_bounds)).select(
            *self._columns
        )
