"""Trip validation: which raw rows are clean, and why the others are not.

All rules are plain comparisons on raw columns, so Catalyst pushes them into
the Parquet scan (``PushedFilters``) and no shuffle is involved.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiplens import presets
from tiplens.sources.readers import lowercase_name_map


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Rename every column to lower case in one projection; fail on clashes."""
    lowercase_name_map(df.columns)
    return df.toDF(*[c.lower() for c in df.columns])


def select_measures(df: DataFrame, *cols: str) -> DataFrame:
    """Keep only the named columns (the scan then reads only those)."""
    return df.select(*cols)


def has_passengers(passenger_col: str = "passenger_count") -> Column:
    """Passenger count present and not zero (negative counts pass)."""
    c = F.col(passenger_col)
    return c.isNotNull() & (c != 0)


def non_negative(caps: Mapping[str, float] = presets.CLEANING_CAPS) -> Column:
    """Every capped measure present and >= 0."""
    cond = None
    for name in caps:
        c = F.col(name)
        rule = c.isNotNull() & (c >= 0)
        cond = rule if cond is None else cond & rule
    return cond


def within_caps(caps: Mapping[str, float] = presets.CLEANING_CAPS) -> Column:
    """Every capped measure at most its cap.  NaN fails: Spark orders NaN above
    every number, and the explicit ``isnan`` keeps that visible."""
    cond = None
    for name, cap in caps.items():
        c = F.col(name)
        rule = (c <= F.lit(float(cap))) & ~F.isnan(c)
        cond = rule if cond is None else cond & rule
    return cond


def is_clean(caps: Mapping[str, float] = presets.CLEANING_CAPS, passenger_col: str = "passenger_count") -> Column:
    """The full cleaning predicate: passengers, signs and caps."""
    return has_passengers(passenger_col) & non_negative(caps) & within_caps(caps)


def filter_has_passengers(df: DataFrame) -> DataFrame:
    return df.where(has_passengers())


def filter_non_negative(df: DataFrame, caps: Mapping[str, float] = presets.CLEANING_CAPS) -> DataFrame:
    return df.where(non_negative(caps))


def filter_within_caps(df: DataFrame, caps: Mapping[str, float] = presets.CLEANING_CAPS) -> DataFrame:
    return df.where(within_caps(caps))


def clean_trips(df: DataFrame, caps: Mapping[str, float] = presets.CLEANING_CAPS) -> DataFrame:
    """Drop rows failing the passenger, sign and cap rules (repeats are kept)."""
    return df.where(is_clean(caps))


def reject_reason(caps: Mapping[str, float] = presets.CLEANING_CAPS,
                  passenger_col: str = "passenger_count") -> Column:
    """The first rule a row breaks, or NULL for a clean row."""
    over = None
    for name, cap in caps.items():
        c = F.col(name)
        rule = (c > F.lit(float(cap))) | F.isnan(c)
        over = rule if over is None else over | rule
    return (
        F.when(~has_passengers(passenger_col), F.lit(presets.REJECT_NO_PASSENGERS))
        .when(~non_negative(caps), F.lit(presets.REJECT_NEGATIVE_OR_MISSING))
        .when(over, F.lit(presets.REJECT_OVER_CAP))
    )


def with_reject_reason(df: DataFrame, caps: Mapping[str, float] = presets.CLEANING_CAPS) -> DataFrame:
    """Append ``reject_reason`` (NULL for clean rows)."""
    return df.withColumn("reject_reason", reject_reason(caps))


def quarantine(df: DataFrame, caps: Mapping[str, float] = presets.CLEANING_CAPS) -> DataFrame:
    """Rows that are not clean, each with the first rule it breaks."""
    return with_reject_reason(df, caps).where(F.col("reject_reason").isNotNull())


def filter_payment_cohort(df: DataFrame, label: str, column: str = "payment_type",
                          labels: Mapping[int, str] = presets.PAYMENT_LABELS) -> DataFrame:
    """Keep the trips whose payment code has one label, e.g. 'Cash' or 'Credit card'.

    ``df`` still holds the codes, so the rule reaches the scan."""
    code = F.col(column)
    if label == presets.DEFAULT_LABEL:
        return df.where(code.isNull() | ~code.isin(list(labels)))
    return df.where(code.isin([c for c, name in labels.items() if name == label]))


def require_columns(df: DataFrame, cols: Sequence[str], what: str = "input") -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks column(s): {', '.join(missing)}")
