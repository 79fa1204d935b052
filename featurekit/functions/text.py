"""String column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted from writer tags and location names during cleaning.
DEFAULT_STRIP_CHARS = "/_-"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_chars(c: Column | str, chars: str = DEFAULT_STRIP_CHARS) -> Column:
    """Delete every character of ``chars`` from a string column.

    ``translate`` with an empty replacement deletes characters literally, so any
    character set is safe (no regular-expression escaping). Null stays null and
    every other character, including blanks, case and en dashes, is kept.
    """
    return F.translate(_col(c), chars, "")


def trim_upper(c: Column | str) -> Column:
    """Trim surrounding blanks and upper-case a code such as a currency or status."""
    return F.upper(F.trim(_col(c)))
