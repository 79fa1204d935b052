"""How the columns of a table differ between two versions of it."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampType

from featurekit.operators.profiling import exact_quantiles

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


class DriftError(ValueError):
    """A new version differs from the old one by more than is allowed."""


def as_numbers(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The numeric and time columns of ``df`` as doubles; NaN becomes null, times are seconds since 1970 in UTC."""
    found: list[Column] = []
    for field in df.schema.fields:
        value = F.col(field.name)
        if columns is not None and field.name not in columns:
            continue
        if isinstance(field.dataType, TimestampType):
            found.append((F.unix_micros(value) / F.lit(1e6)).alias(field.name))
        elif isinstance(field.dataType, DateType):
            found.append((F.unix_date(value) * F.lit(86400.0)).alias(field.name))
        elif isinstance(field.dataType, NumericType):
            number = value.cast("double")
            found.append(F.when(~F.isnan(number), number).alias(field.name))
    return df.select(*found)


def column_statistics(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``column, statistic, value``: the count, mean and exact quartiles of every numeric or time column.

    Each covers the column's non-null values. Without any, the count is 0 and the others are null.
    """
    numbers = as_numbers(df, columns)
    names = numbers.columns
    means = numbers.agg(*[F.struct(F.count(c).alias("n"), F.avg(c).alias("mean")).alias(c) for c in names]).first()
    quartiles = exact_quantiles(numbers, names, list(QUARTILES.values()), counts={c: means[c]["n"] for c in names})
    rows = [(c, "count", float(means[c]["n"])) for c in names] + [(c, "mean", means[c]["mean"]) for c in names]
    known = df.sparkSession.createDataFrame(rows, "column string, statistic string, value double")
    each = F.array(*[F.struct(F.lit(q).alias("statistic"), F.col(f"q{i}").alias("value")) for i, q in enumerate(QUARTILES)])
    return known.unionByName(quartiles.select("column", F.inline(each)))


def drift(before: DataFrame, after: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``column, statistic, before, after, change`` for every column that either version has."""
    old = column_statistics(before, columns).withColumnRenamed("value", "before")
    new = column_statistics(after, columns).withColumnRenamed("value", "after")
    both = old.join(new, ["column", "statistic"], "full")
    return both.withColumn("change", F.col("after") - F.col("before"))


def at_most(limit: float, columns: Sequence[str] | None = None) -> Callable[[DataFrame, DataFrame], None]:
    """A check for ``merge_features``: no count, mean or quartile may change by more than this share of itself."""

    def check(before: DataFrame, after: DataFrame) -> None:
        moved = F.abs("change") > limit * F.abs("before")
        lost = F.col("before").isNotNull() & F.col("after").isNull()
        bad = drift(before, after, columns).where(moved | lost).orderBy("column", "statistic").first()
        if bad:
            raise DriftError(f"{bad['statistic']} of {bad['column']} went from {bad['before']} to {bad['after']}")

    return check
