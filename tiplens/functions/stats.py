"""Statistical aggregate expressions that stay NULL instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def guarded_corr(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation over rows where both values are non-NULL.

    NULL when fewer than two such rows or either side is constant (``corr``
    would divide by zero there).  Built on the regression aggregates, which
    use numerically stable running moments.
    """
    xc, yc = _col(x).cast("double"), _col(y).cast("double")
    return F.try_divide(F.regr_sxy(yc, xc), F.sqrt(F.regr_sxx(yc, xc) * F.regr_syy(yc, xc)))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """end - start in minutes as a double (negative when end is earlier)."""
    return F.timestamp_diff("SECOND", _col(start), _col(end)).cast("double") / F.lit(60.0)
