"""Raw tables: where they live and the schemas they are declared with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(base_dir: str, name: str) -> str:
    """Path of a raw table stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_named(
    spark: SparkSession, base_dir: str, name: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read raw table ``name`` from ``base_dir``, optionally with a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def check_stored_schema(spark: SparkSession, base_dir: str, name: str, schema: StructType | str) -> None:
    """Fail unless the stored table has every declared column with its declared type."""
    declared = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    stored = {f.name: f.dataType.simpleString() for f in read_named(spark, base_dir, name).schema}
    wrong = {
        f.name: (f.dataType.simpleString(), stored.get(f.name, "missing"))
        for f in declared
        if stored.get(f.name) != f.dataType.simpleString()
    }
    if wrong:
        raise ValueError(f"{name} differs from its declared schema (declared, stored): {wrong}")


# Declared schemas of the raw feeds, in stored column order.
LOCATIONS_SCHEMA = (
    "record_id string, gdp_processed_timestamp string, gdp_last_processed_by string, "
    "epoch_id bigint, location_id bigint, location_number bigint, location_name string, "
    "location_city string, source_brand_description string, enterprise_brand_code string, "
    "enterprise_market_code string, enterprise_channel_code string, "
    "merchandise_channel_code string, enterprise_brand_number bigint, "
    "enterprise_market_number bigint, enterprise_channel_number bigint, "
    "merchandise_channel_number bigint, enterprise_brand_description string"
)

ORDER_SALES_SCHEMA = (
    "order_id bigint, line_number int, customer_id bigint, location_id bigint, sku string, "
    "order_ts timestamp, business_date string, loaded_at timestamp, quantity int, "
    "unit_price double, discount_amount double, net_amount double, currency string, "
    "sales_channel string, order_status string, promo_codes array<string>, "
    "payment struct<method:string,installments:int>"
)

STORE_ITEM_COUNTS_SCHEMA = "StoreID int, Location string, Date string, ItemCount int"

FEATURE_PAYLOADS_SCHEMA = (
    "request_id string, received_at timestamp, model_name string, payload string"
)

MARKETS_SCHEMA = (
    "market_number bigint, market_code string, market_name string, country_code string, "
    "currency string, time_zone string"
)

CHURN_LABELS_SCHEMA = (
    "customer_id bigint, as_of_date date, churned int, spend_next_90d double"
)
