"""Date and time expressions, all independent of the session time zone."""

import math
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"

_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
_HTTP_DATE = rf"^[A-Za-z]{{3}}, \d\d (?:{'|'.join(_MONTHS)}) (?!0000)\d{{4}} {TIME_PATTERN}:[0-5]\d GMT\z"


def to_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def utc_literal(timestamp: datetime) -> Column:
    """Return a UTC literal of type ``timestamp_ntz``, the timestamp type used by all tables."""
    return F.lit(to_utc(timestamp).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )


def epoch_seconds(timestamp_col: str) -> Column:
    """Convert a ``timestamp_ntz`` column to whole seconds since the Unix epoch."""
    return F.timestamp_diff(
        "second", utc_literal(datetime(1970, 1, 1, tzinfo=UTC)), timestamp_col
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD date, returning null for other formats and invalid dates."""
    return F.when(text.rlike(rf"^{ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_http_date(text: Column) -> Column:
    """The day of a text like 'Mon, 02 Jun 2025 00:00:00 GMT'; the weekday is not checked."""
    month = F.find_in_set(text.substr(9, 3), F.lit(",".join(_MONTHS)))
    date_str = F.concat_ws("-", text.substr(13, 4), month, text.substr(6, 2))
    return F.when(text.rlike(_HTTP_DATE), date_str.try_cast("date"))


def format_http_date(day: Column) -> Column:
    """A day written like 'Mon, 02 Jun 2025 00:00:00 GMT'."""
    return F.date_format(day, "EEE, dd MMM yyyy '00:00:00 GMT'")


def add_business_days(day: Column, num_days: Column) -> Column:
    """Add business days (Monday to Friday), ignoring holidays. Requires ``num_days >= 1``."""
    weekday = F.weekday(day)
    offset_from_monday = F.least(weekday, F.lit(4)) + num_days
    num_weekends = F.floor(offset_from_monday / 5)
    return F.date_add(
        day, (offset_from_monday + 2 * num_weekends - weekday).cast("int")
    )


def mondays_between(start: Column, end: Column) -> Column:
    """Return all Mondays from ``start`` to ``end`` inclusive, or null if there are none."""
    first_monday = F.next_day(F.date_sub(start, 1), "Mon")
    offsets = F.sequence(F.lit(0), F.datediff(end, first_monday), F.lit(7))
    return F.when(
        first_monday <= end,
        F.transform(offsets, lambda days: F.date_add(first_monday, days)),
    )


def seasonal_terms(day: Column) -> dict[str, Column]:
    """Return cyclical (sine and cosine) encodings of the day of month and day of week."""
    month_angle = math.tau * (F.dayofmonth(day) - 1) / F.dayofmonth(F.last_day(day))
    week_angle = math.tau * F.weekday(day) / 7
    return {
        "month_sin": F.sin(month_angle),
        "month_cos": F.cos(month_angle),
        "week_sin": F.sin(week_angle),
        "week_cos": F.cos(week_angle),
    }


def quarter_start(day: str) -> Column:
    """Truncate a date to its quarter, the granularity at which dated tables are stored and read."""
    return F.trunc(day, "quarter")
