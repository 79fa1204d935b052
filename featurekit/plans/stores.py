"""Jobs over the daily store item-count reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.functions.dates import ymd_date
from featurekit.operators.aggregates import sum_by
from featurekit.sources.tables import STORE_ITEM_COUNTS_SCHEMA, read_named


def raw_store_item_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_named(spark, base_dir, "store_item_counts", STORE_ITEM_COUNTS_SCHEMA)


def item_totals(df: DataFrame) -> DataFrame:
    """Total ItemCount per Location text, as the store ETL does.

    Location is compared exactly (case and blanks matter) and a null Location
    is one group; a 32-bit count sums to a 64-bit total.
    """
    return sum_by(df, "Location", "ItemCount", "TotalItemCount")


def store_features(df: DataFrame) -> DataFrame:
    """One row of item-count features per reporting store."""
    rows = df.dropDuplicates().withColumn("day", ymd_date("Date"))
    return rows.groupBy("StoreID").agg(
        F.count_distinct("day").alias("reported_days"),
        F.sum("ItemCount").alias("total_items"),
        F.max("ItemCount").alias("max_items"),
        F.max("day").alias("last_report_date"),
        F.count_if(F.col("ItemCount").isNull()).alias("null_counts"),
    )


def daily_totals(df: DataFrame) -> DataFrame:
    """Item totals per store and report day, exact repeats counted once."""
    rows = df.dropDuplicates().withColumn("report_date", ymd_date("Date")).where(F.col("report_date").isNotNull())
    return rows.groupBy("StoreID", "report_date").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.sum("ItemCount").alias("total_items"),
    )


def location_text_variants(df: DataFrame) -> DataFrame:
    """Stores whose reports spell their Location in more than one way.

    Distinct (store, spelling) pairs are formed first, so each store's list
    holds only its distinct spellings.
    """
    pairs = df.select("StoreID", "Location").where(F.col("Location").isNotNull()).distinct()
    return (
        pairs.groupBy("StoreID")
        .agg(F.count(F.lit(1)).alias("n_variants"), F.array_sort(F.collect_list("Location")).alias("variants"))
        .where(F.col("n_variants") >= 2)
    )


# --------------------------------------------------------------------- jobs


def store_item_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_totals(raw_store_item_counts(spark, base_dir))


def store_item_count_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return store_features(raw_store_item_counts(spark, base_dir))


def store_daily_item_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_totals(raw_store_item_counts(spark, base_dir))


def store_location_text_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return location_text_variants(raw_store_item_counts(spark, base_dir))


# ------------------------------------------------------------- DuckDB oracles

_DAY_SQL = (
    "CASE WHEN regexp_matches(trim(Date), '^\\d{4}-\\d{1,2}-\\d{1,2}$') "
    "THEN CAST(try_strptime(trim(Date), '%Y-%m-%d') AS DATE) END"
)

STORE_ITEM_TOTALS_SQL = (
    "SELECT Location, CAST(sum(ItemCount) AS BIGINT) AS TotalItemCount "
    "FROM store_item_counts GROUP BY Location"
)

STORE_ITEM_COUNT_FEATURES_SQL = f"""
SELECT StoreID, count(DISTINCT day) AS reported_days, CAST(sum(ItemCount) AS BIGINT) AS total_items,
       max(ItemCount) AS max_items, max(day) AS last_report_date,
       count(*) FILTER (WHERE ItemCount IS NULL) AS null_counts
FROM (SELECT *, {_DAY_SQL} AS day FROM (SELECT DISTINCT * FROM store_item_counts))
GROUP BY StoreID"""

STORE_DAILY_ITEM_TOTALS_SQL = f"""
SELECT StoreID, report_date, count(*) AS n_reports, CAST(sum(ItemCount) AS BIGINT) AS total_items
FROM (SELECT *, {_DAY_SQL} AS report_date FROM (SELECT DISTINCT * FROM store_item_counts))
WHERE report_date IS NOT NULL GROUP BY StoreID, report_date"""

STORE_LOCATION_TEXT_VARIANTS_SQL = """
SELECT StoreID, count(*) AS n_variants, list_sort(list(Location)) AS variants
FROM (SELECT DISTINCT StoreID, Location FROM store_item_counts WHERE Location IS NOT NULL)
GROUP BY StoreID HAVING count(*) >= 2"""
