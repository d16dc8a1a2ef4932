"""Column -> Column helpers.  All are native Spark expressions (no Python UDFs),
so they stay inside whole-stage code generation."""

from tiplens.functions.clock import (
    clock_text,
    hour_start,
    minute_of_day,
    month_start,
    parse_clock_time,
    ride_time_category,
    weekday_name,
)
from tiplens.functions.labels import code_label, payment_label, rate_code_label, season_label
from tiplens.functions.ratios import clip_upper, safe_ratio, tip_percentage, tip_percentage_decimal
from tiplens.functions.stats import guarded_corr, minutes_between

__all__ = [
    "clip_upper",
    "clock_text",
    "code_label",
    "guarded_corr",
    "hour_start",
    "minute_of_day",
    "minutes_between",
    "month_start",
    "parse_clock_time",
    "payment_label",
    "rate_code_label",
    "ride_time_category",
    "safe_ratio",
    "season_label",
    "tip_percentage",
    "tip_percentage_decimal",
    "weekday_name",
]
