"""The store feature table, kept current from the item-count reports month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from featurekit.functions.dates import mdy_date, ymd_date
from featurekit.functions.text import strip_chars
from featurekit.plans.features import new_feature_table
from featurekit.plans.stores import raw_store_item_counts
from featurekit.sources.feature_tables import create_feature_table, merge_features, set_property, table_property
from featurekit.sources.io import overwrite_table
from featurekit.sources.storage import new_folder

STORE_KEY = "StoreID"
STORE_DESCRIPTION = "Item counts of each store's latest reported month, one row per StoreID"
MONTH_PROPERTY = "featurekit.applied_month"


def curate_reports(raw: DataFrame) -> DataFrame:
    """Distinct reports with a real date and its month; Location is freed of '/', '_' and '-'."""
    day = F.coalesce(ymd_date("Date"), mdy_date("Date"))
    reports = raw.dropDuplicates().withColumn("Date", day).withColumn("Location", strip_chars("Location"))
    return reports.withColumn("report_month", F.trunc("Date", "month"))


def month_features(reports: DataFrame) -> DataFrame:
    """One row of item-count features per store and month."""
    return reports.groupBy("StoreID", "report_month").agg(
        F.count_distinct("Date").alias("reported_days"),
        F.sum("ItemCount").alias("total_items"),
        F.max("ItemCount").alias("max_items"),
        F.count_if(F.col("ItemCount").isNull()).alias("null_counts"),
    )


def refresh_stores(
    spark: SparkSession,
    raw: DataFrame,
    curated_name: str,
    feature_name: str,
    feature_path: str,
    folder: str,
    database_location: str | None = None,
) -> DataFrame:
    """Run ingestion for every month with reports, ascending, and keep the feature table current.

    The reports are curated once and stored by month below ``folder``, those without a readable date
    with a reason in its ``quarantine``. Each run replaces the curated table with its month and then
    creates the feature table or upserts into it. The table records the last month it includes, and a
    rerun after a stop starts behind it.
    """
    curated = curate_reports(raw)
    staged = new_folder(spark, "store-reports")
    curated.withColumn("month", F.coalesce(F.col("report_month").cast("string"), F.lit("none"))).write.partitionBy("month").parquet(staged)
    reports = spark.read.schema(StructType([*curated.schema.fields, StructField("month", StringType())])).parquet(staged)
    undated = reports.where("month = 'none'").select("StoreID", "Location", "ItemCount", F.lit("undated").alias("reason"))
    undated.write.mode("overwrite").parquet(f"{folder}/quarantine")
    done = table_property(spark, feature_name, MONTH_PROPERTY) or ""
    months = sorted(r[0] for r in reports.where("month <> 'none'").select("month").distinct().collect())
    for month in months:
        if month <= done:
            continue
        overwrite_table(reports.where(F.col("month") == month).drop("month"), curated_name, database_location)
        features = month_features(spark.table(curated_name))
        if spark.catalog.tableExists(feature_name):
            merge_features(features, feature_name)
        else:
            create_feature_table(features, feature_name, STORE_KEY, feature_path, STORE_DESCRIPTION)
        set_property(spark, feature_name, MONTH_PROPERTY, month)
    return spark.table(feature_name)


def refresh_store_item_features(spark: SparkSession, base_dir: str) -> DataFrame:
    name, path, db_path = new_feature_table(spark, "store_features")
    database = name.split(".")[0]
    raw = raw_store_item_counts(spark, base_dir)
    return refresh_stores(spark, raw, f"{database}.curated_reports", name, path, new_folder(spark, f"runs/{database}"), db_path)


REFRESH_STORE_ITEM_FEATURES_SQL = r"""
WITH reports AS (
  SELECT StoreID, ItemCount,
         CASE WHEN regexp_full_match(trim(Date), '\d{4}-\d{1,2}-\d{1,2}') THEN CAST(try_strptime(trim(Date), '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(trim(Date), '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(trim(Date), '%m/%d/%Y') AS DATE) END AS day
  FROM (SELECT DISTINCT * FROM store_item_counts))
SELECT StoreID, CAST(date_trunc('month', day) AS DATE) AS report_month, count(DISTINCT day) AS reported_days,
       CAST(sum(ItemCount) AS BIGINT) AS total_items, max(ItemCount) AS max_items,
       count(*) FILTER (WHERE ItemCount IS NULL) AS null_counts
FROM reports JOIN (SELECT StoreID, date_trunc('month', max(day)) AS latest FROM reports GROUP BY StoreID) USING (StoreID)
WHERE day >= latest GROUP BY ALL"""
