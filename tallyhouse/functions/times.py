"""UTC timestamp arithmetic, and ISO-8601 parsing and formatting for the wire format.

Spark's calendar functions depend on the session time zone. These helpers use epoch time instead,
so windows and dates are always in UTC.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# A date, optionally followed by HH[:MM[:SS[.fraction][zone]]]. Spark's cast alone is too lenient:
# it also accepts a year on its own, or a time without a date, which defaults to today.
_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d"
    r"(?:[T ]\d\d(?::\d\d(?::\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?)?)?\z"
)
_UTC_OFFSET_PATTERN = r"(?<=.{19})[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?\z"
_UTC_MIDNIGHT = "YYYY-MM-DDT00:00:00Z"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for ``window`` and ``withWatermark``."""
    return f"{to_micros(duration)} microseconds"


def shift_time(
    timestamp: Column | str, duration: timedelta, steps: Column | int = 1
) -> Column:
    """Add ``steps * duration`` to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(to_micros(duration)).cast("long") * steps
    )


def floor_time(timestamp: Column | str, duration: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``duration``."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(duration)))
    )


def ceil_time(timestamp: Column | str, duration: timedelta) -> Column:
    """Round a timestamp up to a multiple of ``duration``."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros + F.pmod(-epoch_micros, F.lit(to_micros(duration)))
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / (DAY // SECOND)).cast("int")
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / to_micros(SECOND)


def collect_epoch_micros(df: DataFrame, agg_expr: Column) -> int | None:
    """Eagerly evaluate a timestamp aggregate over ``df`` and return it as epoch microseconds."""
    return df.agg(F.unix_micros(agg_expr)).first()[0]


def timestamp_literal(epoch_micros: int | None) -> Column:
    """Convert epoch microseconds to a timestamp literal, which enables data skipping in scans."""
    return F.timestamp_micros(F.lit(epoch_micros).cast("long"))


def parse_iso_time(text: Column) -> Column:
    """Parse a wire-format timestamp, returning null if invalid. The time zone defaults to UTC."""
    suffix = (
        F.when(text.endswith("Z"), "")
        .when(text.rlike(r"\.\d+\z"), "Z")
        .otherwise(F.substr(F.lit(_UTC_MIDNIGHT), F.length(text) + 1))
    )
    parsed = F.concat(text, suffix).try_cast("timestamp")
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        F.coalesce(parsed, _parse_with_extended_offset(text)),
    )


def _parse_with_extended_offset(text: Column) -> Column:
    """Parse a timestamp with a UTC offset of up to 23:59. Spark's cast only supports 18 hours."""
    local_time = F.regexp_replace(text, _UTC_OFFSET_PATTERN, "Z").try_cast("timestamp")
    offset = F.regexp_replace(
        F.concat(text, F.lit("00")), r"^.*([+-]\d\d):?(\d\d).*", "$1:$2"
    )
    offset_minutes = offset.try_cast("interval hour to minute").cast("bigint")
    return shift_time(local_time, -MINUTE, offset_minutes)


def format_iso_time(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO-8601 UTC ending in ``Z``, with six fractional digits if nonzero."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    whole_second = F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast(
        "string"
    )
    micros = F.pmod(F.unix_micros(timestamp), F.lit(to_micros(SECOND)))
    fraction = F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    return F.concat(
        F.replace(whole_second, F.lit(" "), F.lit("T")),
        F.when(micros > 0, fraction).otherwise(""),
        F.lit("Z"),
    )
