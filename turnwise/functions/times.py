"""Date and duration expressions for UTC timestamps and the API's timestamp strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    from_utc_timestamp,
    pmod,
    regexp_extract,
    unix_seconds,
    weekday,
)

from turnwise.functions.columns import ColumnOrName

LOCAL_ZONE = "Canada/Eastern"

SECOND_MICROS = 1_000_000
MINUTE_MICROS = 60 * SECOND_MICROS
HOUR_MICROS = 60 * MINUTE_MICROS
DAY_MICROS = 24 * HOUR_MICROS

_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"T\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour (0-23) of a timestamp."""
    return pmod(floor(unix_seconds(timestamp) / 3_600), 24).cast("int")


def local_date(timestamp: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Return the calendar date of a timestamp in ``zone``, accounting for daylight saving time."""
    return utc_date(from_utc_timestamp(timestamp, zone))


def local_hour(timestamp: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Return the hour of a timestamp in ``zone``, accounting for daylight saving time."""
    return utc_hour(from_utc_timestamp(timestamp, zone))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a string's leading ``yyyy-MM-dd`` without time zone conversion; null if invalid."""
    return regexp_extract(text, _DATE_PATTERN, 0).try_cast("date")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a full ISO 8601 timestamp ending in ``Z`` or an offset; null for any other input."""
    return regexp_extract(text, _TIMESTAMP_PATTERN, 0).try_cast("timestamp")


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday of the week containing ``day``."""
    return date_sub(day, weekday(day))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, flooring each to a whole second first."""
    return unix_seconds(end) - unix_seconds(start)
