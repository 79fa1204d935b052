"""Dataset profiles as DataFrames: table, columns, numeric statistics, top
values, histograms and correlations.

Each profile is a fixed number of Spark jobs whatever the column count: wide
aggregations over all columns at once, or a long (column, value) form that
is shuffled by column and value. NaN counts as missing, like null.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

QUANTILE_PROBS = [0.05, 0.25, 0.5, 0.75, 0.95]
QUANTILE_NAMES = ["q05", "q25", "q50", "q75", "q95"]
# Value ranges that a column is cut into at once, and how many values a range may hold to be sorted.
RANGES, RANGE_VALUES = 200, 1_000_000


def is_missing(df: DataFrame, column: str) -> Column:
    """Null, or NaN for floating-point columns."""
    c = F.col(column)
    if isinstance(df.schema[column].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(df: DataFrame, column: str) -> Column:
    """The column's value, or null when it is missing."""
    return F.when(~is_missing(df, column), F.col(column))


def _numeric_columns(df: DataFrame, columns: Sequence[str] | None) -> list[str]:
    if columns is not None:
        return list(columns)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, x double) for every present value of ``columns``."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column"), present(df, c).cast("double").alias("x")) for c in columns]
    )
    return df.select(F.inline(pairs)).where(F.col("x").isNotNull())


# ------------------------------------------------------------------- table


def table_summary(df: DataFrame) -> DataFrame:
    """Rows, columns, missing cells and duplicate rows (null equals null).

    Distinct rows are counted with their multiplicity in one aggregation, so
    missing cells are summed over distinct rows weighted by their copies. Rows are
    dealt out before they are counted, so no task keeps the rows of a whole input split.
    """
    groupable = [f.name for f in df.schema.fields if not isinstance(f.dataType, MapType)]
    missing = sum((is_missing(df, c).cast("long") for c in df.columns), F.lit(0))
    # As text, equal numbers are dealt alike: -0.0 is 0.0, and NaN is NaN.
    texts = {c: (F.col(c) + F.lit(0.0)).cast("string") for c in groupable if isinstance(df.schema[c].dataType, (DoubleType, FloatType))}
    plain = [c for c in groupable if not isinstance(df.schema[c].dataType, (ArrayType, StructType))]
    counted = df.withColumn("__missing", missing).withColumns(texts)
    rows = counted.repartition(*plain, "__missing").groupBy(*groupable, "__missing").agg(
        F.count(F.lit(1)).alias("__copies")
    )
    return rows.agg(
        F.sum("__copies").alias("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.coalesce(F.sum(F.col("__missing") * F.col("__copies")), F.lit(0)).cast("bigint").alias("missing_cells"),
        (F.sum("__copies") - F.count(F.lit(1))).alias("duplicate_rows"),
    ).select(
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        "n_columns",
        "missing_cells",
        F.coalesce("duplicate_rows", F.lit(0)).cast("bigint").alias("duplicate_rows"),
    )


# ----------------------------------------------------------------- columns


def _distinct_key(df: DataFrame, column: str) -> Column:
    """A text form of a present value that is equal exactly when the values are.

    Floating-point values get +0.0 added so that -0.0 and 0.0 are one value, as
    in Spark's own grouping; nested values are written as JSON. Timestamps count
    as instants, so two of them in a repeated autumn hour stay apart.
    """
    t = df.schema[column].dataType
    value = present(df, column)
    if isinstance(t, (DoubleType, FloatType)):
        return (value + F.lit(0.0)).cast("string")
    if isinstance(t, (ArrayType, StructType, MapType)):
        return F.to_json(value)
    if isinstance(t, TimestampType):
        return F.unix_micros(value).cast("string")
    return value.cast("string")


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact number of distinct present values per column, as (column, n_distinct).

    Every row becomes one narrow (column, value) pair per column; pairs are
    de-duplicated with map-side combining and counted per column. This moves
    far less data than one distinct aggregate per column over full-width rows.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), _distinct_key(df, c).alias("value")) for c in columns])
    return (
        df.select(F.inline(pairs))
        .where(F.col("value").isNotNull())
        .distinct()
        .groupBy("column")
        .agg(F.count(F.lit(1)).alias("n_distinct"))
    )


def column_summary(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: type, missing and exact distinct counts, text length and time range."""
    columns = list(columns or df.columns)
    aggs = []
    for c in columns:
        t = df.schema[c].dataType
        length = F.char_length(c) if isinstance(t, StringType) else None
        is_time = isinstance(t, (TimestampType, TimestampNTZType))
        aggs += [
            F.count_if(is_missing(df, c)).alias(f"{c}__missing"),
            (F.min(length) if length is not None else F.lit(None).cast("int")).alias(f"{c}__minlen"),
            (F.max(length) if length is not None else F.lit(None).cast("int")).alias(f"{c}__maxlen"),
            (F.min(c) if is_time else F.lit(None)).cast("timestamp").alias(f"{c}__mintime"),
            (F.max(c) if is_time else F.lit(None)).cast("timestamp").alias(f"{c}__maxtime"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(c).alias("column"),
                F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                F.col(f"{c}__missing").cast("bigint").alias("n_missing"),
                F.col(f"{c}__minlen").cast("int").alias("min_length"),
                F.col(f"{c}__maxlen").cast("int").alias("max_length"),
                F.col(f"{c}__mintime").alias("min_time"),
                F.col(f"{c}__maxtime").alias("max_time"),
            )
            for i, c in enumerate(columns)
        ]
    )
    # Both sides hold one row per column.
    return (
        wide.select(F.inline(rows))
        .join(F.broadcast(distinct_counts(df, columns)), "column", "left")
        .select(
            "position",
            "column",
            "data_type",
            "n_missing",
            F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
            "min_length",
            "max_length",
            "min_time",
            "max_time",
        )
    )


# ----------------------------------------------------------- numeric stats


def order_statistics(df: DataFrame, wanted: dict[str, set[int]], ranges: int = RANGES) -> dict[tuple[str, int], float]:
    """The values at the given positions, from 0, of each column's sorted non-null doubles.

    No task ever holds a whole column. A sketch of fixed size cuts a column into value ranges, exact
    counts locate the ranges that hold a wanted position, and ranges with up to RANGE_VALUES values are
    sorted. Larger ones are cut again like columns of their own. A frequent value gets a range to
    itself and is found without sorting. Spark's driver sees range borders, counts and the results.
    """
    wanted = {c: ks for c, ks in wanted.items() if ks}
    if not wanted:
        return {}
    columns = list(wanted)
    values = df.select(*[F.col(c).alias(f"v{i}") for i, c in enumerate(columns)])
    shares = [i / ranges for i in range(ranges + 1)]
    sketch = values.agg(*[F.percentile_approx(v, shares, 10 * ranges) for v in values.columns]).first()
    # A border and the next larger double enclose one value.
    borders = [sorted({b for x in cuts or () for b in (x, math.nextafter(x, math.inf)) if math.isfinite(b)}) for cuts in sketch]
    splits = [[-math.inf, *cuts, math.inf] if cuts else [-math.inf, 0.0, math.inf] for cuts in borders]
    ranged = Bucketizer(splitsArray=splits, inputCols=values.columns, outputCols=[f"r{i}" for i in range(len(columns))]).transform(values)
    pairs = [F.struct(F.lit(i).alias("i"), F.col(f"r{i}").cast("int").alias("r"), F.col(f"v{i}").alias("x")) for i in range(len(columns))]
    long = ranged.select(F.inline(F.array(*pairs))).where(F.col("x").isNotNull())
    found: dict[tuple[str, int], float] = {}
    again: dict[tuple[int, int], dict[int, int]] = {}  # ranges that hold wanted positions: position there -> position in the column
    crowded = set()
    below, column = 0, None
    for i, r, n, least, most in long.groupBy("i", "r").agg(F.count("x"), F.min("x"), F.max("x")).orderBy("i", "r").collect():
        below = below if i == column else 0
        inside = {k - below: k for k in wanted[columns[i]] if below <= k < below + n}
        if least == most:
            found |= {(columns[i], k): least for k in inside.values()}
        elif inside:
            again[i, r] = inside
            crowded |= {(i, r)} if n > RANGE_VALUES else set()
        below, column = below + n, i
    if crowded:
        names = {f"{i}_{r}": (i, r) for i, r in crowded}
        parts = ranged.select(*[F.when(F.col(f"r{i}") == r, F.col(f"v{i}")).alias(name) for name, (i, r) in names.items()])
        for (name, k), x in order_statistics(parts, {name: set(again[at]) for name, at in names.items()}, ranges).items():
            found[columns[names[name][0]], again[names[name]][k]] = x
    small = [at for at in again if at not in crowded]
    if small:
        positions = df.sparkSession.createDataFrame([(*at, k) for at in small for k in again[at]], "i int, r int, k long")
        chosen = long.join(F.broadcast(positions), ["i", "r"], "left_semi")
        upto = F.sum("n").over(Window.partitionBy("i", "r").orderBy("x"))
        ranked = chosen.groupBy("i", "r", "x").agg(F.count("x").alias("n")).withColumn("upto", upto)
        hits = ranked.join(F.broadcast(positions), ["i", "r"]).where("k < upto and k >= upto - n")
        found |= {(columns[h["i"]], again[h["i"], h["r"]][h["k"]]): h["x"] for h in hits.collect()}
    return found


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float] = QUANTILE_PROBS,
    buckets: int = RANGES,
    counts: dict[str, int] | None = None,
) -> DataFrame:
    """Exact quantiles of each column's present values, interpolated linearly
    between order statistics at position p(n-1), counted from 0.

    ``buckets`` is the number of value ranges tried at once (see ``order_statistics``). ``counts``
    (present values per column) saves a pass when the caller already has them. Returns
    (column, n, q0, q1, ...).
    """
    columns = list(columns)
    schema = "column string, n bigint, " + ", ".join(f"q{i} double" for i in range(len(probs)))
    numbers = df.select(*[present(df, c).cast("double").alias(c) for c in columns])
    if counts is None:
        counts = numbers.agg(*[F.count(c).alias(c) for c in columns]).first().asDict()
    places = {c: [p * (counts[c] - 1) for p in probs] if counts[c] else [] for c in columns}
    found = order_statistics(numbers, {c: {f(x) for x in at for f in (math.floor, math.ceil)} for c, at in places.items()}, buckets)

    def between(column: str, at: float) -> float:
        low, high = found[column, math.floor(at)], found[column, math.ceil(at)]
        return low if low == high else low + (at - math.floor(at)) * (high - low)

    rows = [(c, counts[c], *([between(c, at) for at in places[c]] or [None] * len(probs))) for c in columns]
    return df.sparkSession.createDataFrame(rows, schema)


def numeric_stats(df: DataFrame, columns: Sequence[str] | None = None, exact: bool = True) -> DataFrame:
    """Descriptive statistics per numeric column over its present values.

    Moments come from one wide aggregation; skewness and kurtosis are the
    sample-adjusted forms of Spark's population moments. Quantiles are exact
    (see ``exact_quantiles``) or, with ``exact=False``, from a sketch.
    """
    columns = _numeric_columns(df, columns)
    spark = df.sparkSession
    aggs = []
    for c in columns:
        x = present(df, c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__sd"),
            F.count_if(x == 0).alias(f"{c}__zeros"),
            F.var_pop(x).alias(f"{c}__m2"),
            F.skewness(x).alias(f"{c}__g1"),
            F.kurtosis(x).alias(f"{c}__g2"),
        ]
    # One row per profiled column: collect it once so that the quantile passes
    # below do not recompute the moments.
    wide_agg = df.agg(*aggs)
    wide = spark.createDataFrame([wide_agg.first()], wide_agg.schema)
    stats = wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column"),
                        *[F.col(f"{c}__{k}").alias(k) for k in ["n", "min", "max", "mean", "sd", "zeros", "m2", "g1", "g2"]],
                    )
                    for c in columns
                ]
            )
        )
    )
    n = F.col("n").cast("double")
    ok_m2 = F.col("m2").isNotNull() & (F.col("m2") != 0)
    skew = F.when(ok_m2 & (n >= 3), F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2))
    kurt = F.when(ok_m2 & (n >= 4), ((n + 1) * F.col("g2") + 6) * (n - 1) / ((n - 2) * (n - 3)))
    if exact:
        moments = wide.first()
        counts = {c: moments[f"{c}__n"] for c in columns}
        q = exact_quantiles(df, columns, QUANTILE_PROBS, counts=counts).select(
            "column", *[F.col(f"q{i}").alias(name) for i, name in enumerate(QUANTILE_NAMES)]
        )
    else:
        q = approx_quantiles(long_values(df, columns)).drop("n")
    return (
        stats.join(q, "column", "left")
        .select(
            "column",
            F.col("n").cast("bigint").alias("n"),
            "min",
            "max",
            "mean",
            F.col("sd").alias("stddev"),
            *QUANTILE_NAMES,
            F.col("zeros").cast("bigint").alias("zeros"),
            skew.alias("skewness"),
            kurt.alias("kurtosis"),
        )
    )


def approx_quantiles(values: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Sketch-based quantiles per column (rank error about n / accuracy)."""
    agg = values.groupBy("column").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("x", QUANTILE_PROBS, accuracy).alias("q")
    )
    return agg.select("column", "n", *[F.col("q")[i].alias(name) for i, name in enumerate(QUANTILE_NAMES)])


# -------------------------------------------------------------- top values


def top_values(df: DataFrame, columns: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` most frequent present values per column, as text.

    Ties go to the smaller text (binary order). The rank filter lets Spark
    keep only the best ``k`` per column on each mapper before the shuffle.
    """
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column"), present(df, c).cast("string").alias("value")) for c in columns]
    )
    counts = (
        df.select(F.inline(pairs))
        .where(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    w = Window.partitionBy("column").orderBy(F.desc("count"), F.asc("value"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("column", F.col("rank").cast("int"), "value", "count")
    )


# -------------------------------------------------------------- histograms


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width bin counts per column; empty bins kept with n = 0.

    The per-column bounds (one row per column) are broadcast to the value
    scan; a constant column gives one bin holding every value.
    """
    values = long_values(df, columns)
    bounds = values.groupBy("column").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    raw_bin = F.floor((F.col("x") - F.col("lo")) / width).cast("int") + 1
    binned = values.join(F.broadcast(bounds), "column").select(
        "column", F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins))).alias("bin")
    )
    counts = binned.groupBy("column", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = bounds.select(
        "column",
        "lo",
        "hi",
        F.explode(F.when(F.col("hi") == F.col("lo"), F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins)))).alias("bin"),
    )
    low = F.col("lo") + (F.col("bin") - 1) * width
    high = F.when((F.col("bin") == bins) | (F.col("hi") == F.col("lo")), F.col("hi")).otherwise(
        F.col("lo") + F.col("bin") * width
    )
    return grid.join(counts, ["column", "bin"], "left").select(
        "column",
        F.col("bin").cast("int"),
        low.alias("bin_low"),
        high.alias("bin_high"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )


# ------------------------------------------------------------ correlations


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every column pair over rows where both are present.

    Null when fewer than two such rows or either side is constant there.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1 :]]
    aggs = []
    for j, (a, b) in enumerate(pairs):
        both = ~is_missing(df, a) & ~is_missing(df, b)
        xa = F.when(both, F.col(a).cast("double"))
        xb = F.when(both, F.col(b).cast("double"))
        aggs += [
            F.count_if(both).alias(f"n{j}"),
            F.covar_samp(xa, xb).alias(f"c{j}"),
            F.stddev_samp(xa).alias(f"sa{j}"),
            F.stddev_samp(xb).alias(f"sb{j}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(a).alias("column_a"),
                F.lit(b).alias("column_b"),
                F.col(f"n{j}").cast("bigint").alias("n"),
                F.when(
                    (F.col(f"n{j}") >= 2) & (F.col(f"sa{j}") > 0) & (F.col(f"sb{j}") > 0),
                    F.col(f"c{j}") / (F.col(f"sa{j}") * F.col(f"sb{j}")),
                ).alias("correlation"),
            )
            for j, (a, b) in enumerate(pairs)
        ]
    )
    return wide.select(F.inline(rows))
