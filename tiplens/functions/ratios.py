"""Ratios and caps that must not raise under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator), _col(denominator))


def tip_percentage(tip: Column | str = "tip_amount", fare: Column | str = "fare_amount") -> Column:
    """Tip as a percentage of fare, rounded half away from zero to 2 places.

    Divides first, then multiplies by 100, then rounds; NULL when the fare is 0.
    """
    return F.round(safe_ratio(tip, fare) * F.lit(100.0), 2)


def tip_percentage_decimal(tip: Column | str = "tip_amount", fare: Column | str = "fare_amount") -> Column:
    """``tip_percentage`` as a fixed-point decimal(10,2)."""
    return tip_percentage(tip, fare).try_cast("decimal(10,2)")


def clip_upper(value: Column | str, cap: Column | float) -> Column:
    """Replace values above ``cap`` by ``cap``; NULL and NaN pass unchanged.

    Unlike ``least``, which turns NULL and NaN into the cap, this keeps missing
    values missing.
    """
    c = _col(value)
    cap_col = cap if isinstance(cap, Column) else F.lit(float(cap))
    return F.when(~F.isnan(c) & (c > cap_col), cap_col).otherwise(c)
