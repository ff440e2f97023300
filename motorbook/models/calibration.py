"""Tariff calibration: fit surcharges to actual losses and cap renewal price increases."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit, when

from motorbook.functions.columns import money_sum
from motorbook.functions.rating import STANDARD_TARIFF, Tariff
from motorbook.operators.claims import with_claims_experience
from motorbook.schemas import TOTAL
from motorbook.scratch import materialize, create_literal_df

log = logging.getLogger(__name__)

_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class BalancedFactors:
    """Fitted factors, one row per term, and whether expected and actual losses match for every term."""

    terms: DataFrame
    converged: bool


def balance_surcharges(
    clean_policies: DataFrame, clean_claims: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> BalancedFactors:
    """Fit multiplicative factors so that expected losses equal actual losses for the base and each rule.

    Uses Bailey's method of marginal totals. Spark aggregates premium and loss per combination of
    rules (at most 16), and the factors are solved from those totals on the driver.
    """
    rules = tariff.rules()
    experience_df = with_claims_experience(
        clean_policies.filter(col("annual_premium") > 0),
        clean_claims.filter(col("claim_amount") > 0),
    )
    cells = sorted(
        experience_df.groupBy(
            lit(True).alias("base"),
            *[rules[name].alias(name) for name in tariff.surcharges],
        )
        .agg(
            count("*").alias("policies"),
            F.sum("annual_premium").alias("premium"),
            F.sum("total_claim_amount").alias("loss"),
        )
        .collect()
    )
    terms = ["base", *tariff.surcharges]
    indicators = np.array(
        [[cell[term] for cell in cells] for term in terms], dtype=bool
    )
    premium, loss = (
        np.array([cell[name] for cell in cells], dtype=float)
        for name in ("premium", "loss")
    )
    factors, converged = _solve_marginal_totals(indicators, premium, loss)
    log.log(
        logging.INFO if converged else logging.WARNING,
        "surcharge factors converged: %s",
        converged,
    )

    rows = [
        (
            term,
            sum(cell.policies for cell in cells if cell[term]),
            sum((cell.loss for cell in cells if cell[term]), Decimal(0)),
            float(factor),
        )
        for term, factor in zip(terms, factors)
    ]
    schema = f"term string, policies bigint, actual_loss {TOTAL}, factor double"
    return BalancedFactors(
        create_literal_df(clean_policies.sparkSession, rows, schema), converged
    )


def _solve_marginal_totals(
    indicators: np.ndarray, premium: np.ndarray, loss: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Solve for the factors with Newton's method in log space. A term without losses has no positive solution.

    To avoid overshooting, steps are damped so that no cell's expected loss changes by more than a factor of e.
    """
    log_factors = np.zeros(len(indicators))
    actual = indicators @ loss
    for _ in range(_MAX_ITERATIONS):
        expected = premium * np.exp(log_factors @ indicators)
        step = np.linalg.lstsq(
            (indicators * expected) @ indicators.T,
            indicators @ (loss - expected),
            rcond=None,
        )[0]
        max_change = np.abs(step @ indicators).max(initial=0)
        if max_change < 1e-13:
            break
        log_factors += step / max(1, max_change)
    return np.exp(log_factors), bool(
        actual.all() and np.allclose(indicators @ expected, actual, rtol=1e-10, atol=0)
    )


def cap_renewals(
    new_prices: DataFrame,
    previous_prices: DataFrame,
    max_increase: Decimal = Decimal("0.25"),
) -> DataFrame:
    """Cap each renewal at ``max_increase`` above its previous price while preserving the new total premium.

    All prices are scaled by the smallest common ``uplift`` that recovers the premium lost to the caps.
    If no such uplift exists, it is null and every policy is charged its cap.
    """
    price = col("final_premium")
    ceilings_df = previous_prices.filter(price > 0).select(
        "id", (price * (1 + max_increase)).alias("ceiling")
    )
    renewals_df = materialize(
        new_prices.filter(price > 0).select("id", price).join(ceilings_df, "id", "left")
    )
    uplift = lit(_solve_uplift(renewals_df)).cast("double")
    charged_premium = least(uplift * price, col("ceiling").cast("double"))
    return renewals_df.select(
        "id", price, uplift.alias("uplift"), charged_premium.alias("charged_premium")
    )


def _solve_uplift(renewals_df: DataFrame) -> float | None:
    """Solve for the uplift with Newton's method, using one shuffle-free scan per iteration.

    Total premium is concave and piecewise linear in the uplift, so the iteration never overshoots and
    converges exactly once no further policy reaches its cap.
    """
    price = col("final_premium")
    ceiling = col("ceiling")
    target_total, ceiling_total, n_without_ceiling = renewals_df.agg(
        money_sum(price), F.sum(ceiling), count_if(ceiling.isNull())
    ).first()
    if not n_without_ceiling and (ceiling_total or 0) < target_total:
        return None
    uplift = 1.0
    while True:
        is_capped = (ceiling < price * uplift).eqNullSafe(True)
        capped_total, uncapped_total = renewals_df.agg(
            F.sum(when(is_capped, ceiling)), F.sum(when(~is_capped, price))
        ).first()
        next_uplift = (
            float((target_total - (capped_total or 0)) / uncapped_total)
            if uncapped_total
            else uplift
        )
        if next_uplift <= uplift:
            return uplift
        uplift = next_uplift
