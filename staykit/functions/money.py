"""Exact decimal ratios and the shared hotel KPI measures.

Spark's decimal division keeps six fractional digits and rounds there, so a
second ``round(x, 2)`` can round twice (0.0049996 -> 0.005000 -> 0.01).  The
ratios here are computed on integers instead: both sides are scaled to whole
numbers and ``round(n / d, s)`` half away from zero is
``sign * ((2 * |n| * 10^s + |d|) div (2 * |d|)) / 10^s``.  Everything stays a
JVM expression inside whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_WHOLE = DecimalType(38, 0)


def exact_ratio(num: Column, den: Column, scale: int, precision: int = 38,
                num_scale: int = 2, den_scale: int = 0) -> Column:
    """round(num / den, scale), half away from zero, as decimal(precision, scale).

    ``num_scale`` and ``den_scale`` are the number of fractional digits the
    inputs carry (2 for money, 0 for counts).  The result is null when the
    denominator is zero or either side is null.
    """
    common = max(num_scale, den_scale)
    # Scaling both sides by 10^common makes them whole numbers with the same ratio.
    n = (num.cast(DecimalType(38, num_scale)) * F.lit(10 ** common)).cast(_WHOLE)
    d = (den.cast(DecimalType(38, den_scale)) * F.lit(10 ** common)).cast(_WHOLE)
    an, ad = F.abs(n), F.abs(d)
    top = (F.lit(2) * an * F.lit(10 ** scale) + ad).cast(_WHOLE)
    bottom = (F.lit(2) * ad).cast(_WHOLE)
    # top - top % bottom is a multiple of bottom, so this division is exact.
    q = ((top - top % bottom) / bottom).cast(_WHOLE)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    value = signed.cast(DecimalType(38, 0)) * F.lit(Decimal(1).scaleb(-scale))
    return F.when(d != 0, value.cast(DecimalType(precision, scale)))


def pct(part: Column, whole: Column, precision: int = 10, part_scale: int = 0,
        whole_scale: int = 0) -> Column:
    """round(100 * part / whole, 2); null when whole is zero."""
    return exact_ratio(part.cast(DecimalType(38, part_scale)) * F.lit(100), whole, 2,
                       precision, num_scale=part_scale, den_scale=whole_scale)


def kpi_measures(revenue: Column, occupied: Column, available: Column,
                 money_precision: int = 24) -> list[Column]:
    """Occupancy %, ADR and RevPAR from summed revenue and room nights.

    They are ratios of sums: occupancy is occupied over available nights, ADR
    revenue over occupied nights and RevPAR revenue over available nights.
    """
    return [
        pct(occupied, available).alias("occupancy_rate_pct"),
        exact_ratio(revenue, occupied, 2, money_precision).alias("adr"),
        exact_ratio(revenue, available, 2, money_precision).alias("revpar"),
    ]
