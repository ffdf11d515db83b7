"""Calendar features and date/time parsing and formatting, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    dayofmonth,
    format_string,
    hour,
    lit,
    minute,
    month,
    quarter,
    regexp_extract,
    translate,
    try_element_at,
    unix_date,
    weekday,
    weekofyear,
    when,
)

# Month names as they appear in reports and in the label dictionary.
MONTH_NAMES = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)
CALENDAR_FEATURES = ("month", "day", "weekday", "iso_week", "quarter", "is_weekend")
SATURDAY = 5
SECONDS_PER_DAY = 86_400

_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"


def calendar_features(date: Column) -> dict[str, Column]:
    """Return the `CALENDAR_FEATURES` for a date. Monday is weekday 0."""
    return {
        "month": month(date),
        "day": dayofmonth(date),
        "weekday": weekday(date),
        "iso_week": weekofyear(date),
        "quarter": quarter(date),
        "is_weekend": (weekday(date) >= SATURDAY).cast("int"),
    }


def month_name(date: Column) -> Column:
    return try_element_at(lit(list(MONTH_NAMES)), month(date))


def epoch_seconds(date: Column) -> Column:
    """Return the seconds from the Unix epoch to the start of `date`."""
    return unix_date(date).cast("bigint") * SECONDS_PER_DAY


def parse_date(text: Column) -> Column:
    """Parse a date in strict `yyyy-MM-dd` format, returning null if invalid."""
    return when(text.rlike(rf"\A{_DATE}\z"), text.try_cast("date"))


def parse_utc_time(text: Column) -> Column:
    """Parse `yyyy-MM-ddTHH:mm:ss`, optional fractional seconds, then `Z` or `+00:00`. Return null if invalid."""
    pattern = rf"\A({_DATE}T\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|\+00:00)\z"
    return regexp_extract(text, pattern, 1).try_cast("timestamp_ntz")


def format_utc_time(timestamp: Column) -> Column:
    """Format a UTC timestamp as an ISO 8601 string accepted by `parse_utc_time`."""
    return concat(translate(timestamp.cast("string"), " ", "T"), lit("+00:00"))


def format_to_minute(timestamp: Column, date_pattern: str) -> Column:
    """Format as `date_pattern` followed by `HH:mm`. The parts are formatted separately to avoid shifts in DST gaps."""
    time_suffix = format_string(" %02d:%02d", hour(timestamp), minute(timestamp))
    return concat(date_format(timestamp.cast("date"), date_pattern), time_suffix)
