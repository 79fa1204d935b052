"""Location deliveries as a stream: curated appends and a maintained feature table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from featurekit.plans.curation import CURATED_COLUMNS, clean_epoch_rows, curate_locations
from featurekit.plans.features import LOCATION_DESCRIPTION, LOCATION_KEY
from featurekit.sources.feature_tables import create_feature_table, replace_keys
from featurekit.sources.storage import new_folder, new_name
from featurekit.sources.tables import LOCATIONS_SCHEMA
from featurekit.streaming.common import read_stream, run_available, table_files


def ingest_location_stream(
    spark: SparkSession,
    source_dir: str,
    sink_path: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append every arriving location row, curated, to the Parquet sink.

    Curation is a stateless projection, so each micro-batch is independent;
    the file sink's commit log makes every batch land exactly once, across
    stops and restarts.
    """
    stream = read_stream(spark, source_dir, LOCATIONS_SCHEMA, file_glob, max_files_per_trigger)
    writer = curate_locations(stream).writeStream.format("parquet").option("path", sink_path)
    run_available(writer, checkpoint)
    return spark.read.parquet(sink_path)


class EpochUpserter:
    """Keeps a location feature table current from deliveries in any order.

    Arriving rows are staged per micro-batch. Once the available input is
    drained, the locations that it touched are derived again from all rows
    staged for them: a location has the row of the newest epoch that holds
    exactly one distinct row for it, and no row if there is none. The result is
    that of the batch refresh over the same rows, however files and micro-batches
    split the epochs. The last batch included is recorded after the table is
    published, so work that was stopped is done again.
    """

    def __init__(self, spark: SparkSession, feature_name: str, folder: str):
        self.spark = spark
        self.feature_name = feature_name
        self.folder = folder.rstrip("/")

    def stage(self, batch: DataFrame, batch_id: int) -> None:
        # Overwriting the batch's own folder makes a replayed batch idempotent.
        batch.write.mode("overwrite").parquet(f"{self.folder}/pending/batch={batch_id}")

    def _staged(self) -> DataFrame:
        curated = curate_locations(self.spark.createDataFrame([], LOCATIONS_SCHEMA)).schema
        schema = StructType([*curated.fields, StructField("batch", LongType())])
        return self.spark.read.schema(schema).parquet(f"{self.folder}/pending")

    def _last_applied(self) -> int:
        """The newest micro-batch that the table includes, or -1."""
        try:
            ledger = self.spark.read.schema("rows bigint, batch bigint").parquet(f"{self.folder}/ledger")
            return ledger.agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0]
        except AnalysisException:  # nothing applied yet
            return -1

    def apply(self) -> None:
        """Bring the table and the quarantine up to all staged rows."""
        try:
            staged = self._staged()
        except AnalysisException:  # nothing staged yet
            return
        fresh = staged.where(F.col("batch") > self._last_applied())
        newest, rows = fresh.agg(F.max("batch"), F.count("*")).first()
        if newest is None:
            return
        touched = fresh.where("location_id is not null").select("location_id").distinct()
        known = staged.join(touched, "location_id", "left_semi").select(*CURATED_COLUMNS)
        good, _ = clean_epoch_rows(known)
        current = good.groupBy("location_id").agg(F.max_by(F.struct(*CURATED_COLUMNS), "epoch_id").alias("row")).select("row.*")
        if self.spark.catalog.tableExists(self.feature_name):
            replace_keys(touched, current, self.feature_name)
        else:
            create_feature_table(
                current, self.feature_name, LOCATION_KEY, f"{self.folder}/features", LOCATION_DESCRIPTION
            )
        _, bad = clean_epoch_rows(staged.select(*CURATED_COLUMNS))
        bad.write.mode("overwrite").parquet(f"{self.folder}/quarantine")
        ledger = self.spark.createDataFrame([(rows,)], "rows bigint")
        ledger.write.mode("overwrite").parquet(f"{self.folder}/ledger/batch={newest}")


def upsert_location_stream(
    spark: SparkSession,
    source_dir: str,
    feature_name: str,
    folder: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep ``feature_name`` current from the location stream, one new version per run."""
    upserter = EpochUpserter(spark, feature_name, folder)
    stream = curate_locations(read_stream(spark, source_dir, LOCATIONS_SCHEMA, file_glob, max_files_per_trigger))
    run_available(stream.writeStream.foreachBatch(upserter.stage), checkpoint)
    upserter.apply()
    return spark.table(feature_name)


# --------------------------------------------------------------------- jobs


def stream_locations_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw location table read as a file stream into the curated rows."""
    folder = new_folder(spark, "stream-locations")
    return ingest_location_stream(
        spark, table_files(base_dir, "locations"), f"{folder}/curated", f"{folder}/checkpoint"
    )


def stream_location_feature_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The location feature table kept current from the location stream."""
    folder = new_folder(spark, "stream-location-features")
    database = new_name("stream_features")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{folder}/warehouse'")
    return upsert_location_stream(
        spark, table_files(base_dir, "locations"), f"{database}.locations", folder, f"{folder}/checkpoint"
    )
