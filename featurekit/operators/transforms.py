"""Row-wise transforms: each is a single projection, so Catalyst fuses them
into one code-generated stage with the scan and prunes unused columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from featurekit.functions.dates import loose_date
from featurekit.functions.text import DEFAULT_STRIP_CHARS, strip_chars


def strip_columns(df: DataFrame, columns: Sequence[str], chars: str = DEFAULT_STRIP_CHARS) -> DataFrame:
    """Delete ``chars`` in place from each string column in ``columns``.

    Column order is kept; a non-string column is an error.
    """
    types = dict(df.dtypes)
    for c in columns:
        if c not in types:
            raise ValueError(f"column {c} does not exist")
        if not isinstance(df.schema[c].dataType, StringType):
            raise TypeError(f"column {c} is {types[c]}, not string")
    return df.withColumns({c: strip_chars(c, chars) for c in columns})


def derive_date(df: DataFrame, source: str, target: str, strict: bool = False) -> DataFrame:
    """Add ``target``, the calendar date of the timestamp text in ``source``.

    The original column is kept. Unreadable text gives null; with ``strict``
    the value must be a real date or timestamp column instead of text.
    """
    if strict:
        return df.withColumn(target, F.to_date(F.col(source)))
    src_type = df.schema[source].dataType
    if isinstance(src_type, StringType):
        return df.withColumn(target, loose_date(source))
    return df.withColumn(target, F.to_date(F.col(source)))


def select_features(df: DataFrame, mapping: Mapping[str, str] | Sequence[tuple[str, str]]) -> DataFrame:
    """Keep the mapped columns in mapping order, renaming source to target.

    A missing source column or a repeated target name is an error.
    """
    pairs = list(mapping.items()) if isinstance(mapping, Mapping) else list(mapping)
    targets = [t for _, t in pairs]
    if len(set(targets)) != len(targets):
        raise ValueError("repeated target column in mapping")
    missing = [s for s, _ in pairs if s not in df.columns]
    if missing:
        raise ValueError(f"missing source columns: {missing}")
    return df.select([F.col(s).alias(t) for s, t in pairs])


def total_order(df: DataFrame, first: Sequence[str] = ()) -> list[Column]:
    """Ascending, nulls-first sort keys: ``first`` then every other column."""
    rest = [c for c in df.columns if c not in first]
    return [F.col(c).asc_nulls_first() for c in [*first, *rest]]


def preview(df: DataFrame, n: int = 20, order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """The first ``n`` rows; repeatable only when ``order_by`` is a total order.

    Ordered previews plan as a distributed top-k: every partition keeps its own
    best ``n`` and only those reach the final merge.
    """
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)
