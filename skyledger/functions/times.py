"""Conversions between epoch seconds and UTC `timestamp_ntz` values.

Spark's built-in `timestamp_seconds`, `unix_seconds` and `date_trunc` depend on the session time zone. These helpers
use only `timestamp_ntz` arithmetic, so results are consistent across sessions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = HOUR * MICROS_PER_SECOND


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def from_epoch(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC `timestamp_ntz`."""
    return _epoch() + as_column(seconds).cast("interval second")


def from_epoch_micros(micros: ColumnOrName) -> Column:
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def to_epoch(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to whole epoch seconds."""
    return (as_column(timestamp) - _epoch()).cast("bigint")


def to_epoch_micros(timestamp: ColumnOrName) -> Column:
    return (
        (as_column(timestamp) - _epoch()).cast("decimal(18,6)") * MICROS_PER_SECOND
    ).cast("bigint")


def floor_to(value: ColumnOrName, width: int) -> Column:
    """Round the integer `value` down to the nearest multiple of `width`."""
    return as_column(value) - F.pmod(value, F.lit(width))


def period_number(value: ColumnOrName, width: int) -> Column:
    """Return the index of the `width`-sized bucket containing the integer `value`. Exact over the full bigint range."""
    return F.call_function("div", floor_to(value, width), F.lit(width))


def periods_between(start: ColumnOrName, end: ColumnOrName, width: int) -> Column:
    """Return the indices of all buckets overlapping the range [`start`, `end`], or null if `start` is after `end`."""
    bucket_indices = F.sequence(period_number(start, width), period_number(end, width))
    return F.when(as_column(start) <= as_column(end), bucket_indices)


def epoch_date(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(period_number(seconds, DAY).cast("int"))


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a `timestamp_ntz` to the hour."""
    return F.timestamp_add(
        "HOUR",
        F.hour(timestamp),
        as_column(timestamp).cast("date").cast("timestamp_ntz"),
    )
