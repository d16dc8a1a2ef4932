"""Default bounds, lookups and schedules, as plain data.

Every operator takes these as parameters; the values here are the defaults
that reproduce the original tip study.
"""

from __future__ import annotations

# Payment type codes as published with the trip records, and their labels.
PAYMENT_LABELS: dict[int, str] = {
    0: "Flex Fare trip",
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# Rate codes and their labels.  "stardard_rate" is the established output
# spelling and is kept so results stay comparable with earlier reports.
RATE_CODE_LABELS: dict[int, str] = {
    1: "stardard_rate",
    2: "jfk",
    3: "newark",
    4: "nassau or westchester",
    5: "negotiated fare",
    6: "group ride",
    99: "null/unknown",
}

# Label for NULL codes and codes missing from a lookup.
DEFAULT_LABEL = "Other"

CARD_CODE = 1
CASH_CODE = 2
DISPUTE_CODE = 4
AIRPORT_RATE_CODES = (2, 3)

# Measures that must be present, non-negative and at most these caps for a
# trip to count as clean.  Bounds are inclusive.
CLEANING_CAPS: dict[str, float] = {
    "tip_amount": 100.0,
    "fare_amount": 250.0,
    "trip_distance": 100.0,
    "total_amount": 300.0,
}

# Reasons a raw trip is rejected, in the order the rules are checked.
REJECT_NO_PASSENGERS = "no_passengers"
REJECT_NEGATIVE_OR_MISSING = "negative_or_missing"
REJECT_OVER_CAP = "over_cap"

# Weekly rush-hour schedule.  Days use Spark's weekday() numbering
# (Monday 0 .. Sunday 6); windows are inclusive minute-of-day ranges.  Rules
# are checked in order and the first match wins, so Friday night counts as a
# weekday evening.
WEEKDAYS = (0, 1, 2, 3, 4)
WEEKEND = (5, 6)
RUSH_HOUR_SCHEDULE: tuple[tuple[str, tuple[int, ...], tuple[tuple[int, int], ...]], ...] = (
    ("weekday morning rush hour", WEEKDAYS, ((420, 600),)),
    ("weekday afternoon rush hour", WEEKDAYS, ((960, 1140),)),
    ("weekday evening rush hour", WEEKDAYS, ((1320, 1439), (0, 120))),
    ("weekend evening rush hour", WEEKEND, ((1080, 1439), (0, 120))),
)
OFF_PEAK_LABEL = "other"

# Meteorological seasons by calendar month.
SEASON_BY_MONTH: dict[int, str] = {
    12: "winter", 1: "winter", 2: "winter",
    3: "spring", 4: "spring", 5: "spring",
    6: "summer", 7: "summer", 8: "summer",
    9: "autumn", 10: "autumn", 11: "autumn",
}

# Band edges for the "do longer or dearer trips tip more" summary.
DISTANCE_BAND_EDGES = (0, 1, 2, 5, 10, 20)
FARE_BAND_EDGES = (0, 10, 20, 30, 40, 50, 75, 100)
DURATION_BAND_EDGES = (0, 5, 10, 20, 30, 60)

# Chart defaults.
SCATTER_TIP_CAP = 15.0
BOX_FARE_CAP = 100.0
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42
DEFAULT_ROW_CAP = 1_000_000

# First and last day (exclusive) of the period the trip records cover.
SPAN_START = "2020-01-01"
SPAN_END = "2025-01-01"
