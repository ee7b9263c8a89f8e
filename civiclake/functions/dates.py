"""UTC date and time helpers. Unparseable input returns null instead of failing the job."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
# Inclusive bounds of the years 1 to 9999, in epoch seconds.
EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)

_EPOCH = "timestamp_ntz '1970-01-01 00:00:00'"
_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME = r"[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?"
_OFFSET = r"(Z|[+-]\d{2}(:?\d{2})?)"


def timestamp_literal(dt: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in UTC. A naive ``dt`` is assumed to be UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def day_of(timestamp_col: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.col(timestamp_col).cast("date")


def truncate_to_month(timestamp_col: str) -> Column:
    """Truncate a date or timestamp column to the first day of the month."""
    return F.trunc(day_of(timestamp_col), "month")


def truncate_to_minute(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the minute. Avoids ``date_trunc``, which converts via the session time zone."""
    minute_of_day = F.hour(timestamp_col) * 60 + F.minute(timestamp_col)
    return F.timestamp_add(
        "MINUTE", minute_of_day, day_of(timestamp_col).cast("timestamp_ntz")
    )


def in_date_range(timestamp_col: str, first_day: date, last_day: date) -> Column:
    """Check whether a timestamp is in the inclusive date range, using a half-open interval for predicate pushdown."""
    validate_date_range(first_day, last_day)
    start = F.lit(first_day).cast("timestamp_ntz")
    end = F.date_add(F.lit(last_day), 1).cast("timestamp_ntz")
    return (F.col(timestamp_col) >= start) & (F.col(timestamp_col) < end)


def explode_date_range(first_day: date, last_day: date) -> Column:
    """Generate one row per day in the inclusive date range."""
    validate_date_range(first_day, last_day)
    return F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))


def validate_date_range(first_day: date, last_day: date) -> None:
    """Raise ``ValueError`` for a reversed date range, which would otherwise silently match no rows."""
    if first_day > last_day:
        raise ValueError(
            f"the first day {first_day} lies after the last day {last_day}"
        )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC timestamp with microsecond precision."""
    elapsed = F.make_dt_interval(secs=seconds.try_cast("decimal(18,6)"))
    return F.when(seconds.between(*EPOCH_RANGE), F.expr(_EPOCH) + elapsed)


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format."""
    return F.when(text.rlike(rf"^{_DATE}\z"), text.try_cast("date"))


def parse_utc_date(text: Column) -> Column:
    """Parse an ISO 8601 timestamp to its UTC date. Timestamps without an offset are assumed to be UTC."""
    with_seconds = F.regexp_replace(text, r"^(.{16})(?=[Z+-])", "$1:00")
    epoch_day = F.floor(
        F.unix_seconds(with_seconds.try_cast("timestamp")) / SECONDS_PER_DAY
    )
    return F.when(
        text.rlike(rf"^{_DATE}{_TIME}{_OFFSET}\z"),
        F.date_from_unix_date(epoch_day.cast("int")),
    ).when(
        text.rlike(rf"^{_DATE}({_TIME})?\z"),
        text.try_cast("timestamp_ntz").cast("date"),
    )


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month containing ``day``, shifted by ``month_offset`` months."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)
