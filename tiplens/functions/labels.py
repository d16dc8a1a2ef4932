"""Code-to-label lookups as CASE expressions.

A caller's lookup becomes one ``CASE WHEN`` chain, which Catalyst can
constant-fold and code-generate; nothing leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiplens import presets


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_label(code: Column | str, lookup: Mapping[object, str], default: str = presets.DEFAULT_LABEL) -> Column:
    """Map each code to its label; NULL and unlisted codes give ``default``.

    The result is never NULL as long as ``default`` is not None.
    """
    if not lookup:
        return F.lit(default)
    c = _col(code)
    expr = None
    for key, label in lookup.items():
        expr = F.when(c == F.lit(key), F.lit(label)) if expr is None else expr.when(c == F.lit(key), F.lit(label))
    return expr.otherwise(F.lit(default))


def payment_label(code: Column | str, lookup: Mapping[int, str] | None = None,
                  default: str = presets.DEFAULT_LABEL) -> Column:
    """Payment type code -> label (1 'Credit card', 2 'Cash', ...)."""
    return code_label(code, presets.PAYMENT_LABELS if lookup is None else lookup, default)


def rate_code_label(code: Column | str, lookup: Mapping[int, str] | None = None,
                    default: str = presets.DEFAULT_LABEL) -> Column:
    """Rate code -> label (2 'jfk', 3 'newark', ...)."""
    return code_label(code, presets.RATE_CODE_LABELS if lookup is None else lookup, default)


def season_label(month_number: Column | str) -> Column:
    """Calendar month number (1-12) -> meteorological season."""
    return code_label(month_number, presets.SEASON_BY_MONTH, default=None)
