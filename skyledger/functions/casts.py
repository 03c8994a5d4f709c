"""Safe casts for feed values. Malformed values become null instead of failing the job.

Strings are validated against a regex before casting, because Spark's casts are too permissive for these feeds
('2024' as a timestamp, '12d' as a number) and are slow to reject invalid input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName, as_column

# Sentinel strings that some polling runs write instead of null.
PLACEHOLDERS = ("None", "nan", "")

_INT_RANGE = (-(2**31), 2**31 - 1)
_DECIMAL = r"^\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*\z"
_INTEGER = r"^\s*([+-]?\d++)(?:\.0*+)?\s*\z"
_ISO_WALL_CLOCK = r"(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?"
_ISO_ZONE = r" ?(?:Z|[+-]\d\d(?::?\d\d)?)"
_ISO_TIME = rf"^ *({_ISO_WALL_CLOCK})(?:{_ISO_ZONE})? *\z"


def regexp_extract_or_null(
    text: ColumnOrName, pattern: str, group_index: int = 1
) -> Column:
    """Extract a capture group from the first match, or return null if nothing matches or the group is empty."""
    return F.nullif(F.regexp_extract(text, pattern, group_index), F.lit(""))


def wall_clock(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 string as `timestamp_ntz`, ignoring any offset. The seconds or entire time may be omitted."""
    return regexp_extract_or_null(text, _ISO_TIME).try_cast("timestamp_ntz")


def parse_fetch_time(text: ColumnOrName) -> Column:
    """Parse the start time of a polling run, which the pollers always write as an ISO 8601 string in UTC."""
    return F.substring_index(text, "+", 1).try_cast("timestamp_ntz")


def fetch_date(text: ColumnOrName) -> Column:
    """Parse the UTC date on which a polling run started."""
    return F.substring(text, 1, 10).try_cast("date")


def decimal_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a finite double."""
    text = as_column(text)
    return finite_or_null(F.when(text.rlike(_DECIMAL), text.try_cast("double")))


def finite_or_null(number: Column) -> Column:
    """Replace doubles that overflowed to positive or negative infinity with null."""
    return F.nullif(F.nullif(number, F.lit(float("inf"))), F.lit(float("-inf")))


def integer_number(text: ColumnOrName, integer_type: str = "bigint") -> Column:
    """Parse a whole-number string, such as '12' or '12.0', as an integer."""
    return regexp_extract_or_null(text, _INTEGER).try_cast(integer_type)


def nearest_int(number: ColumnOrName) -> Column:
    """Round a double to an int using half-even rounding, returning null outside the 32-bit range."""
    rounded = F.rint(number)
    return F.when(rounded.between(*_INT_RANGE), rounded).cast("int")


def null_if_placeholder(text: ColumnOrName) -> Column:
    """Replace missing-value placeholders with null."""
    text = as_column(text)
    return F.when(~text.isin(*PLACEHOLDERS), text)
