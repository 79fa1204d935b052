"""Profiles of the order lines, and the report job that writes them all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurekit.operators.profiling import (
    approx_quantiles,
    column_summary,
    correlations,
    histogram,
    long_values,
    numeric_stats,
    table_summary,
    top_values,
)
from featurekit.plans.sales import raw_order_sales
from featurekit.sources.storage import new_folder

NUMERIC_COLUMNS = [
    "order_id", "line_number", "customer_id", "location_id", "quantity", "unit_price",
    "discount_amount", "net_amount",
]
TOP_VALUE_COLUMNS = [
    "location_id", "customer_id", "sku", "business_date", "quantity", "currency", "sales_channel",
    "order_status",
]
AMOUNT_COLUMNS = ["quantity", "unit_price", "discount_amount", "net_amount"]


def profile_table_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return table_summary(raw_order_sales(spark, base_dir))


def profile_column_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return column_summary(raw_order_sales(spark, base_dir))


def profile_numeric_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return numeric_stats(raw_order_sales(spark, base_dir), NUMERIC_COLUMNS, exact=True)


def profile_top_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_values(raw_order_sales(spark, base_dir), TOP_VALUE_COLUMNS, 10)


def profile_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return histogram(raw_order_sales(spark, base_dir), AMOUNT_COLUMNS, 10)


def profile_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    return correlations(raw_order_sales(spark, base_dir), AMOUNT_COLUMNS)


def approx_profile_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch quantiles of the amount columns, for profiling at any scale."""
    return approx_quantiles(long_values(raw_order_sales(spark, base_dir), AMOUNT_COLUMNS))


def write_report(df: DataFrame, folder: str) -> DataFrame:
    """Write the six profiles of ``df`` as JSON below ``folder``; return ``df`` unchanged."""
    numeric = [c for c in NUMERIC_COLUMNS if c in df.columns]
    profiles = {
        "table_summary": table_summary(df),
        "column_summary": column_summary(df),
        "numeric_stats": numeric_stats(df, numeric, exact=True),
        "top_values": top_values(df, [c for c in TOP_VALUE_COLUMNS if c in df.columns], 10),
        "histogram": histogram(df, [c for c in AMOUNT_COLUMNS if c in df.columns], 10),
        "correlations": correlations(df, [c for c in AMOUNT_COLUMNS if c in df.columns]),
    }
    for name, profile in profiles.items():
        profile.coalesce(1).write.mode("errorifexists").json(f"{folder}/{name}")
    return df


def profile_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile the order lines into a new report folder; return the lines unchanged."""
    return write_report(raw_order_sales(spark, base_dir), new_folder(spark, "profile-report"))


# ------------------------------------------------------------- DuckDB oracles
# The same results stated in DuckDB SQL over the raw tables as views.

# Stored columns of the order lines with their Spark type names.
ORDER_SALES_TYPES = [
    ("order_id", "bigint"), ("line_number", "int"), ("customer_id", "bigint"), ("location_id", "bigint"),
    ("sku", "string"), ("order_ts", "timestamp"), ("business_date", "string"), ("loaded_at", "timestamp"),
    ("quantity", "int"), ("unit_price", "double"), ("discount_amount", "double"), ("net_amount", "double"),
    ("currency", "string"), ("sales_channel", "string"), ("order_status", "string"),
    ("promo_codes", "array<string>"), ("payment", "struct<method:string,installments:int>"),
]
_TYPES = dict(ORDER_SALES_TYPES)


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if _TYPES[c] == "double" else f"({c} IS NULL)"


def _present_sql(c: str) -> str:
    return f"CASE WHEN NOT {_missing_sql(c)} THEN {c} END"


PROFILE_TABLE_SUMMARY_SQL = f"""
SELECT count(*) AS n_rows, CAST({len(ORDER_SALES_TYPES)} AS INTEGER) AS n_columns,
       CAST(sum({' + '.join(f'CAST({_missing_sql(c)} AS BIGINT)' for c, _ in ORDER_SALES_TYPES)}) AS BIGINT)
         AS missing_cells,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_sales)) AS duplicate_rows
FROM order_sales"""


def _column_row_sql(i: int, c: str, t: str) -> str:
    is_text, is_time = t == "string", t == "timestamp"
    return (
        f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column, '{t}' AS data_type, "
        f"count(*) FILTER (WHERE {_missing_sql(c)}) AS n_missing, count(DISTINCT {_present_sql(c)}) AS n_distinct, "
        f"{f'CAST(min(length({c})) AS INTEGER)' if is_text else 'CAST(NULL AS INTEGER)'} AS min_length, "
        f"{f'CAST(max(length({c})) AS INTEGER)' if is_text else 'CAST(NULL AS INTEGER)'} AS max_length, "
        f"{f'min({c})' if is_time else 'CAST(NULL AS TIMESTAMPTZ)'} AS min_time, "
        f"{f'max({c})' if is_time else 'CAST(NULL AS TIMESTAMPTZ)'} AS max_time FROM order_sales"
    )


PROFILE_COLUMN_SUMMARY_SQL = "\nUNION ALL ".join(
    _column_row_sql(i, c, t) for i, (c, t) in enumerate(ORDER_SALES_TYPES)
)


def _numeric_row_sql(c: str) -> str:
    x = f"CAST({_present_sql(c)} AS DOUBLE)"
    return f"""
SELECT '{c}' AS column, count(x) AS n, min(x) AS min, max(x) AS max, avg(x) AS mean,
       stddev_samp(x) AS stddev, q[1] AS q05, q[2] AS q25, q[3] AS q50, q[4] AS q75, q[5] AS q95,
       count(*) FILTER (WHERE x = 0) AS zeros,
       CASE WHEN count(x) >= 3 AND var_pop(x) <> 0 THEN skewness(x) END AS skewness,
       CASE WHEN count(x) >= 4 AND var_pop(x) <> 0 THEN kurtosis(x) END AS kurtosis
FROM (SELECT {x} AS x, (SELECT quantile_cont({x}, [0.05, 0.25, 0.5, 0.75, 0.95]) FROM order_sales) AS q
      FROM order_sales)
GROUP BY q"""


PROFILE_NUMERIC_STATS_SQL = "\nUNION ALL ".join(_numeric_row_sql(c) for c in NUMERIC_COLUMNS)

# DuckDB reserves the word column, so it is quoted where it is referenced.
_COL = '"column"'

PROFILE_TOP_VALUES_SQL = f"""
WITH v AS ({' UNION ALL '.join(f"SELECT '{c}' AS {_COL}, CAST({_present_sql(c)} AS VARCHAR) AS value FROM order_sales" for c in TOP_VALUE_COLUMNS)}),
c AS (SELECT "column", value, count(*) AS count FROM v WHERE value IS NOT NULL GROUP BY "column", value)
SELECT "column", CAST(rank AS INTEGER) AS rank, value, count
FROM (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY count DESC, value) AS rank FROM c)
WHERE rank <= 10"""

_AMOUNT_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS {_COL}, CAST({_present_sql(c)} AS DOUBLE) AS x FROM order_sales" for c in AMOUNT_COLUMNS
)

PROFILE_HISTOGRAM_SQL = f"""
WITH v AS (SELECT * FROM ({_AMOUNT_VALUES_SQL}) WHERE x IS NOT NULL),
b AS (SELECT "column", min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 10.0 AS w FROM v GROUP BY "column"),
binned AS (SELECT v.column, CASE WHEN hi = lo THEN 1
                                 ELSE least(CAST(floor((x - lo) / w) AS INTEGER) + 1, 10) END AS bin
           FROM v JOIN b USING ("column")),
counts AS (SELECT "column", bin, count(*) AS n FROM binned GROUP BY "column", bin),
grid AS (SELECT "column", lo, hi, w, unnest(CASE WHEN hi = lo THEN [1] ELSE range(1, 11) END) AS bin FROM b)
SELECT g.column, CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * w AS bin_low,
       CASE WHEN g.bin = 10 OR hi = lo THEN hi ELSE lo + g.bin * w END AS bin_high,
       coalesce(counts.n, 0) AS n
FROM grid g LEFT JOIN counts ON g.column = counts.column AND g.bin = counts.bin"""


def _pair_sql(a: str, b: str) -> str:
    both = f"NOT {_missing_sql(a)} AND NOT {_missing_sql(b)}"
    xa, xb = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
    return (
        f"SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) FILTER (WHERE {both}) AS n, "
        f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND stddev_samp({xa}) FILTER (WHERE {both}) > 0 "
        f"AND stddev_samp({xb}) FILTER (WHERE {both}) > 0 THEN covar_samp({xa}, {xb}) FILTER (WHERE {both}) / "
        f"(stddev_samp({xa}) FILTER (WHERE {both}) * stddev_samp({xb}) FILTER (WHERE {both})) END AS correlation "
        "FROM order_sales"
    )


PROFILE_CORRELATIONS_SQL = "\nUNION ALL ".join(
    _pair_sql(a, b) for i, a in enumerate(AMOUNT_COLUMNS) for b in AMOUNT_COLUMNS[i + 1 :]
)

PROFILE_REPORT_SQL = "SELECT * FROM order_sales"
