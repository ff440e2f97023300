"""Loss development: reporting delays and estimates of incurred but not reported (IBNR) amounts."""

from __future__ import annotations

from itertools import accumulate
from operator import mul

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    lit,
    sequence,
    trunc,
    when,
    year,
)

from motorbook.functions.columns import (
    array_literal,
    money_sum,
    safe_divide,
    to_utc_date,
)
from motorbook.schemas import TOTAL
from motorbook.scratch import materialize_with_metrics


def build_delay_triangle(topic_claims: DataFrame) -> DataFrame:
    """Build the development triangle of claims by loss month and reporting delay in calendar months."""
    report_date = to_utc_date("sent_at")
    loss_date = col("claim_date")
    delay = (
        (year(report_date) - year(loss_date)) * 12
        + F.month(report_date)
        - F.month(loss_date)
    )
    cells = topic_claims.groupBy(
        trunc(loss_date, "month").alias("loss_month"), delay.alias("delay_months")
    ).agg(count("*").alias("claims"), money_sum("claim_amount").alias("amount"))
    running_window = Window.partitionBy("loss_month").orderBy("delay_months")
    return cells.withColumns(
        {
            "cumulative_claims": F.sum("claims").over(running_window),
            "cumulative_amount": F.sum("amount").over(running_window).cast(TOTAL),
        }
    )


def chain_ladder(triangle: DataFrame) -> DataFrame:
    """Return the reported amount and the chain-ladder estimate of the unreported amount for each loss month.

    Future development is projected from the link ratios of older loss months, up to the greatest
    observed age. Only loss months between the first and last report contribute to the factors
    (``in_factors``): earlier months are missing their initial reports, and later ones can only be
    mistyped dates. Excluded months get an unreported amount of zero. A claim reported before its
    loss date counts as reported in the loss month.
    """
    month = year("loss_month") * 12 + F.month("loss_month")
    delay = col("delay_months")
    age = "months_developed"
    cells, report_bounds = materialize_with_metrics(
        triangle, first=F.min(month + delay), last=F.max(month + delay)
    )
    min_month = report_bounds["first"] or 0
    max_month = report_bounds["last"] or 0
    cells = cells.withColumns(
        {age: max_month - month, "in_factors": month.between(min_month, max_month)}
    )

    link_ratio = safe_divide(
        F.sum("amount"), F.sum(when(delay < col("step"), col("amount")))
    )
    steps = cells.filter("in_factors").withColumn(
        "step", explode(sequence(greatest(delay, lit(0)), age))
    )
    link_ratios = dict(steps.groupBy("step").agg(link_ratio).dropna().collect())
    factors = accumulate(
        (link_ratios.get(step, 1.0) for step in range(max_month - min_month, 0, -1)),
        mul,
        initial=1.0,
    )
    factors_by_age = array_literal(reversed(list(factors)), "double")

    monthly_totals = cells.groupBy("loss_month", age, "in_factors").agg(
        money_sum("amount").alias("reported_amount")
    )
    factor = coalesce(get(factors_by_age, age), lit(1.0))
    unreported_amount = (col("reported_amount") * (factor - 1)).cast(TOTAL)
    return monthly_totals.withColumns(
        {"development_factor": factor, "unreported_amount": unreported_amount}
    )
