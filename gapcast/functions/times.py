"""UTC timestamp helpers and calendar columns derived from dates."""

import math
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from gapcast.functions.columns import ColumnOrName, as_column

_ISO_TIME = (
    r"^\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?)?\z"
)
_SECONDS_PER_DAY = 86_400

# Mean length of a year, and the months of the two seasons with season-specific cloud cover.
DAYS_PER_YEAR = 365.25
WINTER_MONTHS = (12, 1, 2)
SUMMER_MONTHS = (6, 7, 8)


def parse_iso_time(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp, or return null if invalid. The time defaults to midnight and the offset to UTC."""
    text = as_column(text)
    has_offset = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    suffix = (
        F.when(F.length(text) == 10, "T00:00:00Z").when(has_offset, "").otherwise("Z")
    )
    # In a UTC session the cast needs no suffix, and constant folding removes this condition.
    normalized = F.when(
        F.current_timezone().isin("UTC", "Etc/UTC", "GMT"), text
    ).otherwise(F.concat(text, suffix))
    return F.when(text.rlike(_ISO_TIME), normalized.try_cast("timestamp"))


def utc_timestamp_literal(value: str | date | datetime) -> Column:
    """Create a timestamp literal, treating values without a time zone as UTC."""
    parsed = datetime.fromisoformat(str(value))
    return F.lit(parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC))


def to_utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def to_day(value: ColumnOrName, data_type: str) -> Column:
    """Convert a date, a timestamp with or without a time zone, or an ISO string to a UTC date."""
    if data_type == "string":
        return to_utc_date(parse_iso_time(value))
    return (
        to_utc_date(value)
        if data_type == "timestamp"
        else as_column(value).cast("date")
    )


def season(date_col: ColumnOrName) -> Column:
    month = F.month(date_col)
    return (
        F.when(month.isin(*WINTER_MONTHS), "winter")
        .when(month.isin(*SUMMER_MONTHS), "summer")
        .when(month.isNotNull(), "default")
    )


def calendar_parts(date_col: ColumnOrName) -> dict[str, Column]:
    """Return the year, month, English month name and ISO week, used as grouping keys in exports and plots."""
    return {
        "obs_year": F.year(date_col),
        "obs_month": F.month(date_col),
        "month_name": F.monthname(date_col),
        "iso_week": F.weekofyear(date_col),
    }


def encode_day_of_year(date_col: ColumnOrName) -> dict[str, Column]:
    """Encode the day of year as cyclical sine and cosine features, so that December is adjacent to January."""
    angle = 2 * math.pi * F.dayofyear(date_col) / DAYS_PER_YEAR
    return {"doy_sin": F.sin(angle), "doy_cos": F.cos(angle)}
