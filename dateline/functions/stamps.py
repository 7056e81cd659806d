"""Parse and format batch stamps: UTC timestamps in ``yyyyMMddHHmmss`` format.

Results are independent of the session time zone. Invalid stamps yield null, even in ANSI mode.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_SECONDS = 900
"""The feed publishes one batch every 15 minutes."""

DAY_SECONDS = 86_400

_STAMP_PATTERN = r"\A(?!0000)[0-9]{8}(?:[01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]\z"


def stamp_from_file_name(file_name: Column) -> Column:
    """Extract the batch stamp from a file name: everything before the first dot."""
    return F.substring_index(file_name, ".", 1)


def stamp_from_url(url: Column) -> Column:
    """Extract the batch stamp from the file name at the end of a URL."""
    return stamp_from_file_name(F.substring_index(url, "/", -1))


def stamp_day(stamp: Column) -> Column:
    """Return the stamp's date, or null if it is not a valid 14-digit timestamp."""
    iso_date = F.concat_ws(
        "-", stamp.substr(1, 4), stamp.substr(5, 2), stamp.substr(7, 2)
    )
    return F.when(stamp.rlike(_STAMP_PATTERN), iso_date.try_cast("date"))


def stamp_day_text(stamp: Column) -> Column:
    """Return the stamp's date as ``yyyyMMdd``, or null if the stamp is invalid."""
    return F.when(stamp_day(stamp).isNotNull(), stamp.substr(1, 8))


def stamp_time(stamp: Column, day: Column | None = None) -> Column:
    """Parse the stamp as a timestamp, or null if invalid. Pass ``day`` to reuse ``stamp_day``."""
    day = stamp_day(stamp) if day is None else day
    hours, minutes, seconds = (
        stamp.substr(start, 2).try_cast("long") for start in (9, 11, 13)
    )
    midnight = F.unix_date(day).cast("long") * DAY_SECONDS
    return F.timestamp_seconds(midnight + hours * 3600 + minutes * 60 + seconds)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY_SECONDS).cast("int")
    )


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def format_stamp(dt: datetime) -> str:
    """Format a datetime as a batch stamp. Valid stamps sort chronologically."""
    dt = as_utc(dt)
    return f"{dt.year:04d}{dt:%m%d%H%M%S}"


def today() -> str:
    """Return the current UTC date as ``yyyyMMdd``, the prefix of all of today's stamps."""
    return f"{datetime.now(UTC):%Y%m%d}"
