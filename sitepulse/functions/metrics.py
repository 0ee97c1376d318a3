"""Rates, percentages and the health score.

All arithmetic is in double. ``round2`` scales by 100, rounds half away from
zero and scales back; Spark's ``round(x, 2)`` rounds some doubles differently
from the decimal reading of the same ratio (23/4000 would give 0.58).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(v: Column) -> Column:
    """round(v * 100) / 100 in double, halves away from zero."""
    return F.round(v * 100.0, 0) / 100.0


def safe_divide(n: Column, d: Column, default: float = 0.0) -> Column:
    """n / d, or ``default`` when d is NULL or zero. A NULL n stays NULL."""
    d = d.cast("double")
    return F.when(d.isNull() | (d == 0), F.lit(default)).otherwise(n.cast("double") / d)


def percentage(n: Column, total: Column) -> Column:
    """round2((n / total) * 100), dividing first; 0 when either side is missing or total is 0."""
    ratio = F.try_divide(n.cast("double"), total.cast("double"))
    return F.coalesce(round2(ratio * 100.0), F.lit(0.0))


def scaled_rate(n: Column, total: Column) -> Column:
    """round2((n * 100) / total), multiplying first; 0 when total is 0 or missing.

    The per-site silver metrics multiply before dividing, so 23 of 160 gives
    14.38 here and 14.37 with ``percentage``.
    """
    return F.coalesce(
        round2(F.try_divide(n.cast("double") * 100.0, total.cast("double"))), F.lit(0.0)
    )


def health_score(uptime: Column, error_rate: Column, sla_pct: Column) -> Column:
    """max(0, round2(100 - 0.5*error - 0.3*sla + 0.2*uptime)); spans 20 to 120."""
    raw = F.lit(100.0) - error_rate * 0.5 - sla_pct * 0.3 + uptime * 0.2
    return F.greatest(F.lit(0.0), round2(raw))
