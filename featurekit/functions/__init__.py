"""Column expressions built only from Spark's built-in functions."""

from featurekit.functions.dates import loose_date, utc_date, utc_month
from featurekit.functions.text import strip_chars, trim_upper

__all__ = ["loose_date", "strip_chars", "trim_upper", "utc_date", "utc_month"]
