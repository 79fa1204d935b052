"""Feature tables keyed by location_id and customer_id, kept current by upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.operators.drift import drift
from featurekit.plans.curation import clean_epoch_rows, curate_locations
from featurekit.plans.locations import CURATED_LOCATIONS_SQL, curated_locations, raw_locations
from featurekit.plans.sales import CUSTOMER_ORDER_FEATURES_SQL, LOCATION_SALES_FEATURES_SQL, customer_features, location_features, raw_order_sales
from featurekit.plans.stores import STORE_ITEM_COUNT_FEATURES_SQL, raw_store_item_counts, store_features
from featurekit.sources.feature_tables import create_feature_table, merge_features, publish, set_property, stage_merge, table_property
from featurekit.sources.io import overwrite_table
from featurekit.sources.storage import new_folder, new_name, write_once

LOCATION_KEY = "location_id"
LOCATION_DESCRIPTION = "Curated location attributes, one row per location_id"
EPOCH_PROPERTY = "featurekit.applied_epoch"
CUSTOMER_KEY = "customer_id"
CUSTOMER_DESCRIPTION = "Order features per loyalty customer, one row per customer_id"


def epoch_rows(curated: DataFrame, epoch: int) -> DataFrame:
    """Clean feature rows of one delivery epoch (see ``clean_epoch_rows``)."""
    return clean_epoch_rows(curated.where(F.col("epoch_id") == epoch))[0]


def merge_audit(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Keys an upsert of ``source`` into ``target`` keeps, updates, finds the
    same, or inserts; all four actions always present.

    One full outer join by key compares whole rows null-safely.
    """
    cols = [c for c in target.columns if c not in keys]
    t = target.select(*keys, F.struct(*cols).alias("t_row"))
    s = source.select(*keys, F.struct(*cols).alias("s_row"))
    joined = t.join(s, keys, "full")
    in_t, in_s = F.col("t_row").isNotNull(), F.col("s_row").isNotNull()
    same = F.col("t_row").eqNullSafe(F.col("s_row"))
    counts = joined.agg(
        F.count_if(in_t & ~in_s).alias("kept"),
        F.count_if(in_t & in_s & ~same).alias("updated"),
        F.count_if(in_t & in_s & same).alias("same"),
        F.count_if(~in_t & in_s).alias("inserted"),
    )
    return counts.selectExpr(
        "stack(4, 'kept', kept, 'updated', updated, 'same', same, 'inserted', inserted) AS (action, n_keys)"
    ).select("action", F.col("n_keys").cast("bigint"))


def new_feature_table(spark: SparkSession, label: str) -> tuple[str, str, str]:
    """Fresh (table name, data folder, database folder) for a feature table."""
    database = new_name(label)
    return f"{database}.features", new_folder(spark, f"features/{database}"), new_folder(
        spark, f"warehouse/{database}"
    )


def refresh_locations(
    spark: SparkSession,
    raw: DataFrame,
    curated_name: str,
    feature_name: str,
    feature_path: str,
    quarantine_path: str,
    database_location: str | None = None,
) -> DataFrame:
    """Run ingestion per delivery epoch, ascending, and keep the feature table current.

    Every run replaces the curated table with that epoch's curated rows, writes
    its null and repeated keys with a reason to the epoch's own folder of the
    quarantine, then creates the feature table (first run) or upserts into it.
    The table records the epochs it includes, and a rerun starts after the last
    of them: readers never see older values return. A run that fails leaves the
    published feature table as it was. The epoch list is the distinct epoch_id
    values, a handful of rows.
    """
    done = applied_epoch(spark, feature_name)
    pending = raw if done is None else raw.where(F.col("epoch_id") > done)
    for epoch in sorted(r[0] for r in pending.select("epoch_id").distinct().collect()):
        curated_run = curate_locations(raw.where(F.col("epoch_id") == epoch))
        overwrite_table(curated_run, curated_name, database_location)
        good, bad = clean_epoch_rows(spark.table(curated_name))
        bad.write.mode("overwrite").parquet(f"{quarantine_path}/epoch={epoch}")
        if spark.catalog.tableExists(feature_name):
            merge_features(good, feature_name)
        else:
            create_feature_table(good, feature_name, LOCATION_KEY, feature_path, LOCATION_DESCRIPTION)
        set_property(spark, feature_name, EPOCH_PROPERTY, str(epoch))
    return spark.table(feature_name)


def applied_epoch(spark: SparkSession, feature_name: str) -> int | None:
    """The newest delivery epoch that a feature table includes, if any."""
    value = table_property(spark, feature_name, EPOCH_PROPERTY)
    return int(value) if value else None


# --------------------------------------------------------------------- jobs


def create_location_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature table keyed by location_id, created from the clean epoch 1 rows."""
    name, path, db_path = new_feature_table(spark, "location_features")
    rows = epoch_rows(curated_locations(spark, base_dir), 1)
    return create_feature_table(rows, name, LOCATION_KEY, path, LOCATION_DESCRIPTION, db_path)


def merge_location_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The epoch 1 feature table after an upsert of the clean epoch 2 rows."""
    curated = curated_locations(spark, base_dir)
    name, path, db_path = new_feature_table(spark, "location_features")
    create_feature_table(epoch_rows(curated, 1), name, LOCATION_KEY, path, LOCATION_DESCRIPTION, db_path)
    return merge_features(epoch_rows(curated, 2), name)


def feature_merge_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    curated = curated_locations(spark, base_dir)
    return merge_audit(epoch_rows(curated, 1), epoch_rows(curated, 2), [LOCATION_KEY])


def refresh_location_features(spark: SparkSession, base_dir: str) -> DataFrame:
    name, path, db_path = new_feature_table(spark, "location_refresh")
    database = name.split(".")[0]
    return refresh_locations(
        spark,
        raw_locations(spark, base_dir),
        f"{database}.curated_run",
        name,
        path,
        new_folder(spark, f"quarantine/{database}"),
        db_path,
    )


def customer_feature_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer order features loaded into a feature table keyed by customer_id."""
    name, path, db_path = new_feature_table(spark, "customer_features")
    return refresh_customers(customer_features(raw_order_sales(spark, base_dir)), name, path, db_path)


def refresh_customers(features: DataFrame, name: str, path: str, database_location: str | None = None) -> DataFrame:
    """Create the customer feature table on the first run, upsert on later runs."""
    spark = features.sparkSession
    if spark.catalog.tableExists(name):
        return merge_features(features, name)
    return create_feature_table(features, name, CUSTOMER_KEY, path, CUSTOMER_DESCRIPTION, database_location)


def extend_locations(sales: DataFrame, stores: DataFrame, feature_name: str, quarantine_path: str) -> DataFrame:
    """Merge sales and item-count features into the location feature table as new columns.

    Store features go to every location with the store's number. Those of a store that no location
    carries are written to the quarantine instead.
    """
    spark = sales.sparkSession
    merge_features(sales, feature_name)
    places = spark.table(feature_name).select("location_id", F.col("location_number").alias("StoreID"))
    stores = write_once(stores.withColumn("StoreID", F.col("StoreID").cast("bigint")), "store-features")
    stores.join(places, "StoreID", "left_anti").write.mode("overwrite").parquet(quarantine_path)
    return merge_features(places.join(stores, "StoreID").drop("StoreID"), feature_name)


def extend_location_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The refreshed location feature table with sales and item-count features."""
    name, path, db_path = new_feature_table(spark, "wide_locations")
    database = name.split(".")[0]
    quarantine = new_folder(spark, f"quarantine/{database}")
    refresh_locations(spark, raw_locations(spark, base_dir), f"{database}.curated_run", name, path, f"{quarantine}/locations", db_path)
    sales, stores = location_features(raw_order_sales(spark, base_dir)), store_features(raw_store_item_counts(spark, base_dir))
    return extend_locations(sales, stores, name, f"{quarantine}/stores")


def customer_feature_drift(spark: SparkSession, base_dir: str, first_until: str = "2025-12-01 00:00:00+00:00") -> DataFrame:
    """How a refresh changes the customer features, computed before readers see it.

    The first refresh knows the lines loaded before ``first_until``, the second one all lines.
    """
    raw = raw_order_sales(spark, base_dir)
    name, path, db_path = new_feature_table(spark, "customer_drift")
    known = raw.where(F.col("loaded_at") < F.lit(first_until).cast("timestamp"))
    published = refresh_customers(customer_features(known), name, path, db_path)
    staged = stage_merge(customer_features(raw), name)
    columns = [c for c in published.columns if c != CUSTOMER_KEY]
    report = write_once(drift(published, staged.rows(spark), columns), "customer-drift")
    publish(spark, staged)
    return report


# ------------------------------------------------------------- DuckDB oracles


CLEAN_LOCATION_ROWS_SQL = f"""
WITH curated AS ({CURATED_LOCATIONS_SQL}),
d AS (SELECT DISTINCT * FROM curated),
clean AS (SELECT * FROM d WHERE location_id IS NOT NULL
          QUALIFY count(*) OVER (PARTITION BY epoch_id, location_id) = 1)"""

CREATE_LOCATION_FEATURE_TABLE_SQL = f"{CLEAN_LOCATION_ROWS_SQL}\nSELECT * FROM clean WHERE epoch_id = 1"

MERGE_LOCATION_FEATURES_SQL = f"""{CLEAN_LOCATION_ROWS_SQL}
SELECT * FROM clean WHERE epoch_id = 2
UNION ALL
SELECT * FROM clean WHERE epoch_id = 1
  AND location_id NOT IN (SELECT location_id FROM clean WHERE epoch_id = 2)"""

_LOCATION_VALUE_COLUMNS = [
    "processed_timestamp", "last_processed_by", "epoch_id", "record_id", "location_number",
    "location_name", "brand_description", "brand_code", "market_code", "enterprise_channel_code",
    "merchandise_channel_code", "enterprise_brand_number", "enterprise_market_number",
    "enterprise_channel_number", "merchandise_channel_number", "enterprise_brand_description",
]
_ROWS_EQUAL = " AND ".join(f"t.{c} IS NOT DISTINCT FROM s.{c}" for c in _LOCATION_VALUE_COLUMNS)

FEATURE_MERGE_AUDIT_SQL = f"""{CLEAN_LOCATION_ROWS_SQL},
j AS (SELECT t.location_id AS tk, s.location_id AS sk, ({_ROWS_EQUAL}) AS same
      FROM (SELECT * FROM clean WHERE epoch_id = 1) t
      FULL JOIN (SELECT * FROM clean WHERE epoch_id = 2) s ON t.location_id = s.location_id)
SELECT 'kept' AS action, count(*) FILTER (WHERE tk IS NOT NULL AND sk IS NULL) AS n_keys FROM j
UNION ALL SELECT 'updated', count(*) FILTER (WHERE tk IS NOT NULL AND sk IS NOT NULL AND NOT same) FROM j
UNION ALL SELECT 'same', count(*) FILTER (WHERE tk IS NOT NULL AND sk IS NOT NULL AND same) FROM j
UNION ALL SELECT 'inserted', count(*) FILTER (WHERE tk IS NULL AND sk IS NOT NULL) FROM j"""

REFRESH_LOCATION_FEATURES_SQL = f"""{CLEAN_LOCATION_ROWS_SQL}
SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY epoch_id DESC) = 1"""


EXTEND_LOCATION_FEATURES_SQL = f"""
WITH places AS ({REFRESH_LOCATION_FEATURES_SQL}),
sales AS ({LOCATION_SALES_FEATURES_SQL}),
stores AS ({STORE_ITEM_COUNT_FEATURES_SQL})
SELECT places.* REPLACE (coalesce(places.location_id, sales.location_id) AS location_id),
       sales.* EXCLUDE (location_id), stores.* EXCLUDE (StoreID)
FROM places FULL JOIN sales ON places.location_id = sales.location_id
LEFT JOIN stores ON stores.StoreID = places.location_number"""

_EARLY_FEATURES_SQL = CUSTOMER_ORDER_FEATURES_SQL.replace(
    "FROM order_sales", "FROM (SELECT * FROM order_sales WHERE loaded_at < '2025-12-01 00:00:00+00')"
)
_DRIFT_COLUMNS = ["n_orders", "n_lines", "net_total", "first_order_ts", "last_order_ts", "n_locations", "return_lines"]


def _statistics_sql(table: str, value: str) -> str:
    def one(column: str) -> str:
        number = f"epoch_us({column}) / 1000000.0" if column.endswith("_ts") else column
        return f"SELECT '{column}' AS \"column\", CAST({number} AS DOUBLE) AS x FROM {table}"

    values = " UNION ALL ".join(one(c) for c in _DRIFT_COLUMNS)
    return f"""
  SELECT "column", unnest(['count', 'mean', 'q25', 'q50', 'q75']) AS statistic,
         unnest([count(x), avg(x), quantile_cont(x, 0.25), quantile_cont(x, 0.5), quantile_cont(x, 0.75)]) AS {value}
  FROM ({values}) GROUP BY "column\""""


CUSTOMER_FEATURE_DRIFT_SQL = f"""
WITH old AS ({_EARLY_FEATURES_SQL}),
fresh AS ({CUSTOMER_ORDER_FEATURES_SQL}),
merged AS (SELECT * FROM fresh UNION ALL SELECT * FROM old ANTI JOIN fresh USING (customer_id))
SELECT "column", statistic, before, after, after - before AS change
FROM ({_statistics_sql("old", "before")}) JOIN ({_statistics_sql("merged", "after")}) USING ("column", statistic)"""
