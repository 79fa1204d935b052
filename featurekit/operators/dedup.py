"""Version selection and de-duplication by aggregation.

All of these are hash or sort aggregations with map-side partial aggregation, so
a key that holds a third of the rows is collapsed on every mapper before the
shuffle instead of landing whole in one task (as a window would).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Column | str,
    version_count: str | None = None,
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    Ties must be exact copies (so any of them is the answer). Only the columns
    of ``df`` are carried, so project before calling. With ``version_count``,
    the number of distinct ``order`` values per key is added under that name.
    """
    keys = list(keys)
    order_col = F.col(order) if isinstance(order, str) else order
    others = [c for c in df.columns if c not in keys]
    aggs = [F.max_by(F.struct(*others), order_col).alias("__row")]
    if version_count:
        aggs.append(F.count_distinct(order_col).alias(version_count))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [*keys, *[F.col("__row")[c].alias(c) for c in others]]
    if version_count:
        cols.append(version_count)
    return out.select(*cols).select(*df.columns, *([version_count] if version_count else []))


def row_multiplicity(df: DataFrame, count_name: str = "n_copies") -> DataFrame:
    """Distinct rows of ``df`` with how often each occurs (null equals null)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name))
