"""The curated location rows: the standard 17-column shape of a cleaned location feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekit.operators.transforms import derive_date, select_features, strip_columns

# Text columns of the raw location feed whose '/', '_' and '-' are deleted.
CLEANED_COLUMNS = ["location_name", "gdp_last_processed_by"]

# Raw timestamp text and the column that receives its calendar date.
PROCESSED_TEXT = "gdp_processed_timestamp"
PROCESSED_DATE = "gdp_processed_new_times"

# The 17 curated columns, in output order: raw source column -> curated name.
LOCATION_FEATURES = [
    ("gdp_processed_new_times", "processed_timestamp"),
    ("gdp_last_processed_by", "last_processed_by"),
    ("epoch_id", "epoch_id"),
    ("location_id", "location_id"),
    ("record_id", "record_id"),
    ("location_number", "location_number"),
    ("location_name", "location_name"),
    ("source_brand_description", "brand_description"),
    ("enterprise_brand_code", "brand_code"),
    ("enterprise_market_code", "market_code"),
    ("enterprise_channel_code", "enterprise_channel_code"),
    ("merchandise_channel_code", "merchandise_channel_code"),
    ("enterprise_brand_number", "enterprise_brand_number"),
    ("enterprise_market_number", "enterprise_market_number"),
    ("enterprise_channel_number", "enterprise_channel_number"),
    ("merchandise_channel_number", "merchandise_channel_number"),
    ("enterprise_brand_description", "enterprise_brand_description"),
]

CURATED_COLUMNS = [t for _, t in LOCATION_FEATURES]


def curate_locations(raw: DataFrame) -> DataFrame:
    """Clean two text columns, derive the processing date, select 17 columns.

    One output row per input row: repeated rows and keys are kept. The whole
    chain is one projection over the scan, so it plans without a shuffle and
    reads only the 17 source columns it needs.
    """
    return (
        raw.transform(strip_columns, CLEANED_COLUMNS)
        .transform(derive_date, PROCESSED_TEXT, PROCESSED_DATE)
        .transform(select_features, LOCATION_FEATURES)
    )


def clean_epoch_rows(curated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split curated rows into rows fit for a feature table and quarantined rows.

    Exact repeated rows count once. Rows with a null location_id, and all rows
    of a location_id that has two or more distinct rows in one epoch, are
    quarantined with a reason ('null_key' or 'repeated_key'). Each epoch is
    judged on its own, so the rows may span several.

    The clean rows need no join: after de-duplication, one aggregation per key
    keeps the key's only row when it has exactly one. Both steps combine rows
    on the mappers first, so a very frequent key cannot swamp a task. Only the
    quarantine joins back, and only the few repeated keys.
    """
    distinct_rows = curated.dropDuplicates()
    per_key = distinct_rows.groupBy("epoch_id", "location_id").agg(
        F.count(F.lit(1)).alias("__n"),
        F.max(F.struct(*curated.columns)).alias("__row"),
    )
    good = per_key.where(F.col("location_id").isNotNull() & (F.col("__n") == 1)).select(
        *[F.col("__row")[c].alias(c) for c in curated.columns]
    )
    repeated = per_key.where(F.col("location_id").isNotNull() & (F.col("__n") > 1)).select(
        "epoch_id", "location_id"
    )
    bad = (
        distinct_rows.where(F.col("location_id").isNull())
        .withColumn("reason", F.lit("null_key"))
        .unionByName(
            distinct_rows.join(repeated, ["epoch_id", "location_id"], "left_semi").select(*curated.columns).withColumn(
                "reason", F.lit("repeated_key")
            )
        )
    )
    return good, bad
