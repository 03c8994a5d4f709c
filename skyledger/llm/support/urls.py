"""Extract the host and path from a URL without validating or decoding it."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName, as_column

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def extract_host(url: ColumnOrName) -> Column:
    """Return the ASCII-lowercased host, from the first `://` up to `/`, `?`, `#` or the end. Empty if missing."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: ColumnOrName) -> Column:
    """Return the path that follows the host, up to `?`, `#` or the end. Empty if missing."""
    return _extract_url_part(url, 2)


def _extract_url_part(url: ColumnOrName, group: int) -> Column:
    return F.coalesce(
        F.regexp_extract(as_column(url), _HOST_AND_PATH, group), F.lit("")
    )
