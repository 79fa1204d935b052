"""Order lines as a stream: maintained daily totals and watermarked hourly sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampType,
)

from featurekit.functions.dates import period_start, utc_date
from featurekit.operators.dedup import latest_by_key
from featurekit.plans.sales import LINE_KEY, is_counted
from featurekit.sources.storage import new_folder, new_name
from featurekit.sources.tables import ORDER_SALES_SCHEMA
from featurekit.sources.versioned import publish_partitions, read_or_empty, write_version
from featurekit.streaming.common import read_stream, run_available, table_files

LINE_STATE_SCHEMA = (
    "order_id bigint, line_number int, loaded_at timestamp, location_id bigint, sales_date date, "
    "quantity int, net_amount double, counted boolean"
)
DAILY_SCHEMA = (
    "location_id bigint, sales_date date, n_orders bigint, n_lines bigint, units bigint, net_total double"
)
GROUP = ["location_id", "sales_date"]
DAILY_SCHEMA_COLUMNS = ["location_id", "sales_date", "n_orders", "n_lines", "units", "net_total"]


def _line_versions(batch: DataFrame) -> DataFrame:
    rows = batch.select(
        *LINE_KEY,
        "loaded_at",
        "location_id",
        utc_date("order_ts").alias("sales_date"),
        "quantity",
        "net_amount",
        is_counted().alias("counted"),
    )
    return latest_by_key(rows, LINE_KEY, "loaded_at")


def _daily(lines: DataFrame) -> DataFrame:
    return lines.where("counted").groupBy(*GROUP).agg(
        F.count_distinct("order_id").alias("n_orders"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("net_amount").alias("net_total"),
    )


class DailyTotalsMaintainer:
    """Folds each micro-batch of order lines into daily location totals.

    The state is the current version of every line seen so far, partitioned
    by sales period (a month by default) like the totals. A batch's lines replace older versions of
    the same line (the latest loaded_at wins, so late and out-of-order
    deliveries are both handled and exact re-sends change nothing). Earlier
    versions are found by scanning only the key columns of the state; then
    only the sales periods that a changed line leaves or enters are
    rewritten, in both the state and the totals. The totals are published before the
    state, so replaying a batch after a stop at any point gives the same
    tables.
    """

    def __init__(self, spark: SparkSession, state_name: str, totals_name: str, folder: str, grain: str = "month"):
        self.spark = spark
        self.state_name = state_name
        self.totals_name = totals_name
        self.folder = folder.rstrip("/")
        self.grain = grain

    def _period(self, c: str) -> F.Column:
        return period_start(c, self.grain)

    def fold(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        state = read_or_empty(spark, self.state_name, _STATE_TABLE)
        incoming = _line_versions(batch).persist()
        keys = incoming.select(*LINE_KEY)
        previous = state.select(*LINE_KEY, "sales_date").join(keys, LINE_KEY, "left_semi")
        periods = sorted(
            {
                r[0]
                for r in previous.select(self._period("sales_date"))
                .union(incoming.select(self._period("sales_date")))
                .distinct()
                .collect()
            }
        )
        touched_state = state.where(F.col(PART).isin(periods)).select(*_STATE_COLUMNS)
        winners = latest_by_key(
            touched_state.join(keys, LINE_KEY, "left_semi").unionByName(incoming), LINE_KEY, "loaded_at"
        )
        new_state = touched_state.join(keys, LINE_KEY, "left_anti").unionByName(winners)
        staged = write_version(new_state, f"{self.folder}/staged")
        new_lines = spark.read.schema(LINE_STATE_SCHEMA).parquet(staged).select(*_STATE_COLUMNS)
        totals = _daily(new_lines).withColumn(PART, self._period("sales_date")).select(*_TOTALS_TABLE.fieldNames())
        publish_partitions(
            totals, self.totals_name, f"{self.folder}/totals", PART, periods, _TOTALS_TABLE
        )
        lines = new_lines.withColumn(PART, self._period("sales_date")).select(*_STATE_TABLE.fieldNames())
        publish_partitions(
            lines, self.state_name, f"{self.folder}/state", PART, periods, _STATE_TABLE
        )
        incoming.unpersist()


# State and totals are partitioned by sales period (a month by default, a day
# for very large tables): a micro-batch rewrites only the periods its lines
# (and their earlier versions) fall in. Keep one grain per table.
PART = "sales_period"


_STATE_COLUMNS = ["order_id", "line_number", "loaded_at", "location_id", "sales_date", "quantity", "net_amount", "counted"]
_STATE_TABLE = StructType(
    [
        StructField("order_id", LongType()),
        StructField("line_number", IntegerType()),
        StructField("loaded_at", TimestampType()),
        StructField("location_id", LongType()),
        StructField("quantity", IntegerType()),
        StructField("net_amount", DoubleType()),
        StructField("counted", BooleanType()),
        StructField("sales_date", DateType()),
        StructField("sales_period", DateType()),
    ]
)
_TOTALS_TABLE = StructType(
    [
        StructField("location_id", LongType()),
        StructField("n_orders", LongType()),
        StructField("n_lines", LongType()),
        StructField("units", LongType()),
        StructField("net_total", DoubleType()),
        StructField("sales_date", DateType()),
        StructField("sales_period", DateType()),
    ]
)


def maintain_daily_totals(
    spark: SparkSession,
    source_dir: str,
    database: str,
    folder: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    grain: str = "month",
) -> DataFrame:
    """Run the order-line stream into ``<database>.daily_location_sales``,
    partitioned by ``grain`` ('month', or 'day' for very large tables)."""
    maintainer = DailyTotalsMaintainer(
        spark, f"{database}.line_state", f"{database}.daily_location_sales", folder, grain
    )
    stream = read_stream(spark, source_dir, ORDER_SALES_SCHEMA, file_glob, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(maintainer.fold), checkpoint)
    return read_or_empty(spark, maintainer.totals_name, DAILY_SCHEMA).select(*DAILY_SCHEMA_COLUMNS)


_HOURLY_COLUMNS = ["window_start", "window_end", "location_id", "n_lines", "units", "net_total"]
_HOURLY_TABLE = StructType(
    [
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("location_id", LongType()),
        StructField("n_lines", LongType()),
        StructField("units", LongType()),
        StructField("net_total", DoubleType()),
        StructField("sales_period", DateType()),
    ]
)
_HOUR_LINES_TABLE = StructType(
    [
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("order_id", LongType()),
        StructField("line_number", IntegerType()),
        StructField("loaded_at", TimestampType()),
        StructField("location_id", LongType()),
        StructField("quantity", IntegerType()),
        StructField("net_amount", DoubleType()),
        StructField("counted", BooleanType()),
        StructField("sales_period", DateType()),
    ]
)


def hourly_sales_stream(
    spark: SparkSession,
    source_dir: str,
    result_name: str,
    folder: str,
    checkpoint: str,
    watermark: str = "24 hours",
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly sales per location by order time, dropping lines that arrive
    after the event-time watermark has passed their hour.

    The stream keeps the latest version of every line whose hour is still open;
    its state lives in the checkpoint and is evicted once the watermark passes.
    Completed and returned lines count, as in the daily totals. Each micro-batch
    rewrites only the days that its lines fall in, in ``result_name`` and in the
    table of lines beside it. Totals are published first, so a batch that is
    replayed after a stop gives the same tables.
    """
    stream = read_stream(spark, source_dir, ORDER_SALES_SCHEMA, file_glob, max_files_per_trigger)
    version = F.struct("loaded_at", "location_id", "quantity", "net_amount", is_counted().alias("counted"))
    lines = (
        stream.withWatermark("order_ts", watermark)
        .groupBy(F.window("order_ts", "1 hour"), *LINE_KEY)
        .agg(F.max_by(version, "loaded_at").alias("version"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *LINE_KEY, "version.*")
        .withColumn(PART, utc_date("window_start"))
    )
    lines_name = f"{result_name}_lines"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        columns = _HOUR_LINES_TABLE.fieldNames()
        incoming = spark.read.schema(_HOUR_LINES_TABLE).parquet(write_version(batch.select(*columns), f"{folder}/incoming"))
        days = sorted(r[0] for r in incoming.select(PART).distinct().collect())
        if not days:
            return
        keys = ["window_start", *LINE_KEY]
        known = read_or_empty(spark, lines_name, _HOUR_LINES_TABLE).where(F.col(PART).isin(days)).select(*columns)
        merged = write_version(known.join(incoming.select(*keys), keys, "left_anti").unionByName(incoming), f"{folder}/staged")
        current = spark.read.schema(_HOUR_LINES_TABLE).parquet(merged)
        totals = current.where("counted").groupBy("window_start", "window_end", "location_id", PART).agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum("net_amount").alias("net_total"),
        )
        publish_partitions(
            totals.select(*_HOURLY_TABLE.fieldNames()), result_name, f"{folder}/hourly", PART, days, _HOURLY_TABLE
        )
        publish_partitions(current, lines_name, f"{folder}/lines", PART, days, _HOUR_LINES_TABLE)

    run_available(lines.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)
    return read_or_empty(spark, result_name, _HOURLY_TABLE).select(*_HOURLY_COLUMNS)


# --------------------------------------------------------------------- jobs


def _database(spark: SparkSession, label: str) -> tuple[str, str]:
    folder = new_folder(spark, label)
    database = new_name(label.replace("-", "_"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{folder}/warehouse'")
    return database, folder


def stream_order_sales_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    database, folder = _database(spark, "stream-daily-sales")
    return maintain_daily_totals(
        spark, table_files(base_dir, "order_sales"), database, folder, f"{folder}/checkpoint"
    )


def stream_order_sales_hourly_watermarked(spark: SparkSession, base_dir: str) -> DataFrame:
    database, folder = _database(spark, "stream-hourly-sales")
    return hourly_sales_stream(
        spark, table_files(base_dir, "order_sales"), f"{database}.hourly_sales", folder, f"{folder}/checkpoint"
    )
