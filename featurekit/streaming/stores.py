"""Running item totals per Location text from the item-count stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurekit.plans.stores import item_totals
from featurekit.sources.storage import new_folder, new_name
from featurekit.sources.tables import STORE_ITEM_COUNTS_SCHEMA
from featurekit.sources.versioned import point_table, read_or_empty, write_version
from featurekit.streaming.common import read_stream, run_available, table_files

TOTALS_SCHEMA = "Location string, TotalItemCount bigint"


def store_totals_stream(
    spark: SparkSession,
    source_dir: str,
    result_name: str,
    folder: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep running totals per Location in checkpointed aggregation state.

    Each micro-batch emits the full, small set of totals (one row per Location
    spelling), which is published as a new version of ``result_name``.
    """
    stream = read_stream(spark, source_dir, STORE_ITEM_COUNTS_SCHEMA, file_glob, max_files_per_trigger)

    def publish(batch: DataFrame, batch_id: int) -> None:
        point_table(spark, result_name, write_version(batch, f"{folder}/totals"), batch.schema)

    run_available(item_totals(stream).writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return read_or_empty(spark, result_name, TOTALS_SCHEMA)


def stream_store_item_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = new_folder(spark, "stream-store-totals")
    database = new_name("stream_store_totals")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{folder}/warehouse'")
    return store_totals_stream(
        spark, table_files(base_dir, "store_item_counts"), f"{database}.item_totals", folder, f"{folder}/checkpoint"
    )
