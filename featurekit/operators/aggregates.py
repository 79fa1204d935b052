"""Whole-table and grouped aggregations.

Each is a single ``agg``: Spark computes partial aggregates on every mapper and
shuffles only those, so hot keys stay cheap.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_distinct(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Exact number of distinct non-null values of ``column`` over the whole table."""
    return df.agg(F.count_distinct(column).alias(alias or f"n_{column}"))


def approx_distinct(df: DataFrame, column: str, alias: str | None = None, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values (relative std. dev. ``rsd``).

    The sketch is a fixed-size buffer, so the estimate costs one pass and no
    shuffle of values, whatever the cardinality.
    """
    return df.agg(F.approx_count_distinct(column, rsd).alias(alias or f"n_{column}"))


def sum_by(df: DataFrame, keys: str | Sequence[str], value: str, alias: str) -> DataFrame:
    """Total ``value`` per key; a null key is its own group and an all-null group sums to null."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.sum(value).alias(alias))


def entity_features(
    df: DataFrame, keys: str | Sequence[str], features: Mapping[str, Column]
) -> DataFrame:
    """One row of named aggregate features per entity key."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in features.items()])
