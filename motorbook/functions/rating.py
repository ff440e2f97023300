"""Policy rating rules, with the premium surcharge and risk points that each one adds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, when

from motorbook.schemas import PRICE

# Column values that trigger a rule. They must match exactly.
OLD_VEHICLE = "> 2 Years"
DAMAGED = "Yes"

# Rule weights in the standard tariff: surcharges as a fraction of the base premium, and risk points.
SURCHARGES = {
    "senior": Decimal("0.15"),
    "old_vehicle": Decimal("0.10"),
    "damaged": Decimal("0.08"),
    "uninsured": Decimal("0.05"),
}
RISK_POINTS = {
    "senior": 30,
    "old_vehicle": 20,
    "damaged": 25,
    "uninsured": 15,
    "high_premium": 10,
}


@dataclass(frozen=True)
class Tariff:
    """Rating weights and thresholds. The methods build expressions over typed policy columns.

    Pricing and risk scoring both sum the weights of the matching rules, then assign the result to
    a band. Prices use decimal arithmetic to avoid floating-point rounding errors.
    """

    surcharges: Mapping[str, Decimal] = field(default_factory=SURCHARGES.copy)
    risk_points: Mapping[str, int] = field(default_factory=RISK_POINTS.copy)
    senior_above: int = 60
    high_premium_above: Decimal = Decimal(50000)
    high_status_above: Decimal = Decimal(60000)
    low_risk_up_to: int = 30
    medium_risk_up_to: int = 60

    def __post_init__(self) -> None:
        unknown_rules = sorted({*self.surcharges, *self.risk_points} - set(RISK_POINTS))
        if unknown_rules:
            raise ValueError(f"unknown rules: {', '.join(unknown_rules)}")

    def with_surcharges(self, **surcharges: Decimal | str | int) -> Tariff:
        """Return a copy with the given surcharges overridden, e.g. ``with_surcharges(senior="0.2")``."""
        overrides = {rule: Decimal(str(rate)) for rule, rate in surcharges.items()}
        return replace(self, surcharges={**self.surcharges, **overrides})

    def rules(self) -> dict[str, Column]:
        """Return a boolean column for each rule. Null inputs evaluate to false."""
        return {
            rule: expr(f"({condition}) IS TRUE")
            for rule, condition in self._conditions().items()
        }

    def adjustment(self) -> Column:
        """Return the total surcharge rate on the base premium. Surcharges are additive and never compound."""
        rates = self.surcharges.values()
        scale = max([2, *(-rate.as_tuple().exponent for rate in rates)])
        integer_digits = len(str(int(sum(map(abs, rates)))))
        return self._add_up(self.surcharges).cast(
            f"decimal({integer_digits + scale},{scale})"
        )

    def final_premium(self) -> Column:
        """Return the premium after surcharges, rounded to cents (half away from zero)."""
        return F.round(col("annual_premium") * (self.adjustment() + 1), 2).cast(PRICE)

    def premium_status(self, final_premium: Column) -> Column:
        return _assign_band(
            final_premium, {"Normal": self.high_status_above}, above="High"
        )

    def risk_score(self) -> Column:
        return self._add_up(self.risk_points)

    def risk_level(self, score: Column) -> Column:
        upper_bounds = {"Low": self.low_risk_up_to, "Medium": self.medium_risk_up_to}
        return _assign_band(score, upper_bounds, above="High")

    def _conditions(self) -> dict[str, str]:
        return {
            "senior": f"age > {self.senior_above:d}",
            "old_vehicle": f"vehicle_age = '{OLD_VEHICLE}'",
            "damaged": f"vehicle_damage = '{DAMAGED}'",
            "uninsured": "previously_insured = 0",
            "high_premium": f"annual_premium > {self.high_premium_above:f}",
        }

    def _add_up(self, weights: Mapping[str, Decimal | int]) -> Column:
        """Sum the matching rules' weights. Fixed-point notation makes Spark parse them as decimals or integers."""
        conditions = self._conditions()
        terms = [
            f"if({conditions[rule]}, {Decimal(weight):f}, 0)"
            for rule, weight in weights.items()
        ]
        return expr(" + ".join(terms) or "0")


def _assign_band(
    value: Column, upper_bounds: Mapping[str, Decimal | int], above: str
) -> Column:
    """Return the first label whose upper bound is at least ``value``, otherwise ``above``. Nulls stay null."""
    cases = [when(value <= bound, label) for label, bound in upper_bounds.items()]
    return coalesce(*cases, when(value.isNotNull(), above))


STANDARD_TARIFF = Tariff()
