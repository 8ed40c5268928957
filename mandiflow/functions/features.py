"""Agronomic and profitability feature formulas.

Each function returns a Column built from built-in arithmetic, so Catalyst
folds them into one projection inside whole-stage code generation.  The
evaluation order is fixed (left to right as written) so doubles are
reproducible bit for bit; nothing is rounded.  A null operand gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added to the divisor of the nutrient ratio so it is never zero.
NPK_EPSILON = 0.01
# Quintals per metric ton, to turn a yield in tons into quintals.
QUINTALS_PER_TON = 10


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def npk_ratio(n: Column | str = "N", p: Column | str = "P", k: Column | str = "K") -> Column:
    """N / (P + K + 0.01); the 0.01 is always added."""
    return _c(n) / (_c(p) + _c(k) + F.lit(NPK_EPSILON))


def temp_humidity_index(t: Column | str = "temperature", rh: Column | str = "humidity") -> Column:
    """Temperature-humidity index: (1.8T + 32) - (0.55 - 0.0055RH)(1.8T - 26).

    T in degrees Celsius, RH relative humidity in percent (0-100).
    """
    t, rh = _c(t), _c(rh)
    return (F.lit(1.8) * t + F.lit(32)) - (
        (F.lit(0.55) - F.lit(0.0055) * rh) * (F.lit(1.8) * t - F.lit(26))
    )


def rainfall_ph_interaction(rain: Column | str = "rainfall", ph: Column | str = "ph") -> Column:
    """rainfall * soil pH."""
    return _c(rain) * _c(ph)


def revenue_per_ha(
    yield_t: Column | str = "Average_Yield_Tons_per_Ha",
    modal: Column | str = "Modal_Price_Rs_Qtl",
) -> Column:
    """Yield (t/ha) * 10 quintals per ton * modal price (Rs per quintal)."""
    return _c(yield_t) * F.lit(QUINTALS_PER_TON) * _c(modal)


def price_to_cost_ratio(
    revenue: Column | str = "Revenue_Per_Ha",
    cost: Column | str = "Typical_Costs_Rs_per_Ha",
) -> Column:
    """Revenue / cost when cost is above 0, otherwise 0.0."""
    revenue, cost = _c(revenue), _c(cost)
    return F.when(cost > 0, revenue / cost).otherwise(F.lit(0.0))
