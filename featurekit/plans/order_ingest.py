"""Curated order-line table: full and incremental loads with quarantine.

A load keeps the current version of every line (latest ``loaded_at``), trims
and upper-cases the code columns, adds the UTC order date, and routes lines
without a unit price or status to a quarantine table with a reason.

Both tables are partitioned by order period (a month by default). The
incremental load reads only rows above the committed high-water mark of
``loaded_at`` (a filter that reaches the Parquet scan), finds the periods
holding earlier versions of the incoming lines by scanning only key columns,
and rewrites just those periods and the periods of the incoming lines. The
mark is committed last, as a table property: a stopped run is simply redone
from the previous mark, and since the newest version of a line always wins,
redoing it gives the same tables. Exact re-sent rows and reruns without new
rows change nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from featurekit.functions.dates import period_start, utc_date
from featurekit.functions.text import trim_upper
from featurekit.plans.sales import CURRENT_LINES_SQL, LINE_KEY, current_lines, raw_order_sales
from featurekit.sources.io import ensure_database, quote_ident, quote_literal
from featurekit.sources.storage import new_folder, new_name
from featurekit.sources.tables import ORDER_SALES_SCHEMA, check_stored_schema
from featurekit.sources.versioned import point_partitions

NORMALISED_CODES = ["currency", "sales_channel", "order_status"]
CURATED_SCHEMA = ORDER_SALES_SCHEMA + ", order_date date"
QUARANTINE_SCHEMA = CURATED_SCHEMA + ", reason string"
MARK_PROPERTY = "featurekit.loaded_at_mark"
# Partition column of both tables: the first day of the order's UTC period
# (a month by default, a day for very large tables). Keep one grain per table.
PART = "order_period"
#: Lines that one task sorts and merges, on average.
TASK_ROWS = 500_000


def classify_lines(current: DataFrame, grain: str = "month") -> DataFrame:
    """Normalise current lines and add the quarantine reason (null when valid)."""
    reason = F.when(F.col("unit_price").isNull(), F.lit("null_unit_price")).when(
        F.col("order_status").isNull(), F.lit("null_order_status")
    )
    return (
        current.withColumns({c: trim_upper(c) for c in NORMALISED_CODES})
        .withColumn("order_date", utc_date("order_ts"))
        .withColumn("reason", reason)
        .withColumn(PART, period_start("order_date", grain))
    )


def _table_schema(ddl: str) -> StructType:
    base = StructType.fromDDL(ddl)
    return StructType([*base.fields, StructField(PART, DateType())])


def committed_mark(spark: SparkSession, curated_table: str) -> int | None:
    """The committed high-water mark (epoch microseconds of loaded_at), if any."""
    if not spark.catalog.tableExists(curated_table):
        return None
    rows = spark.sql(f"SHOW TBLPROPERTIES {quote_ident(curated_table)}").collect()
    value = {r["key"]: r["value"] for r in rows}.get(MARK_PROPERTY)
    return int(value) if value else None


def load_order_lines(
    spark: SparkSession,
    source: DataFrame,
    curated_table: str,
    quarantine_table: str,
    folder: str,
    up_to=None,
    database_location: str | None = None,
    grain: str = "month",
    replace: bool = False,
) -> DataFrame:
    """One incremental run: rows above the committed mark, up to ``up_to``
    (default: the newest present), merged into the curated and quarantine
    tables, which are partitioned by order period of ``grain``. Returns the
    curated table. With no new rows nothing is written. With ``replace`` the
    run takes all rows of ``source``, and they replace both tables' contents.
    """
    if "." in curated_table:
        ensure_database(spark, curated_table.split(".")[-2], database_location)
    mark = None if replace else committed_mark(spark, curated_table)
    batch = source
    if mark is not None:
        # A plain comparison with a constant, so Parquet skips row groups below the mark.
        batch = batch.where(F.col("loaded_at") > F.timestamp_micros(F.lit(mark)))
    if up_to is not None:
        batch = batch.where(F.col("loaded_at") <= F.lit(up_to).cast("timestamp"))
    newest, n_rows = batch.agg(F.max(F.unix_micros("loaded_at")), F.count("*")).first()
    if newest is None and not replace:
        return _curated(spark, curated_table)
    curated_schema = _table_schema(CURATED_SCHEMA)
    quarantine_schema = _table_schema(QUARANTINE_SCHEMA)
    merged = not replace and spark.catalog.tableExists(curated_table)
    if merged:
        stored = spark.table(curated_table).withColumn("reason", F.lit(None).cast("string")).unionByName(
            spark.table(quarantine_table)
        )
        n_rows += stored.count()
    # Both sides of the merge are dealt to as many tasks as their lines need, so that none sorts more as the table grows.
    tasks = 1 + n_rows // TASK_ROWS
    incoming = classify_lines(current_lines(batch, tasks=tasks), grain)
    staged = incoming
    if replace and spark.catalog.tableExists(curated_table):
        stored = spark.table(curated_table).select(PART).union(spark.table(quarantine_table).select(PART))
        periods = [r[0] for r in stored.union(incoming.select(PART)).distinct().collect()]
    elif merged:
        keys = incoming.select(*LINE_KEY)
        # Rows above the mark supersede every stored version of their line.
        earlier = stored.select(*LINE_KEY, PART).repartition(tasks, *LINE_KEY).join(keys, LINE_KEY, "left_semi").select(PART)
        periods = [r[0] for r in earlier.union(incoming.select(PART)).distinct().collect()]
        kept = stored.where(F.col(PART).isin(periods)).repartition(tasks, *LINE_KEY).join(keys, LINE_KEY, "left_anti")
        staged = kept.unionByName(incoming.select(*kept.columns))
    else:
        periods = [r[0] for r in incoming.select(PART).distinct().collect()]
    # One write holds both outcomes; each table's partitions point into it.
    version = f"{folder.rstrip('/')}/v-{uuid.uuid4().hex}"
    outcome = F.when(F.col("reason").isNull(), F.lit("curated")).otherwise(F.lit("quarantine"))
    staged.select(*quarantine_schema.fieldNames()).withColumn("outcome", outcome).write.mode(
        "errorifexists"
    ).partitionBy("outcome", PART).parquet(version)
    base = folder.rstrip("/")
    point_partitions(
        spark, curated_table, f"{version}/outcome=curated", PART, periods, curated_schema, f"{base}/curated"
    )
    point_partitions(
        spark, quarantine_table, f"{version}/outcome=quarantine", PART, periods, quarantine_schema,
        f"{base}/quarantine",
    )
    spark.sql(
        f"ALTER TABLE {quote_ident(curated_table)} SET TBLPROPERTIES "
        f"({quote_literal(MARK_PROPERTY)} = {quote_literal(str(newest or 0))})"
    )
    return _curated(spark, curated_table)


def _curated(spark: SparkSession, curated_table: str) -> DataFrame:
    columns = StructType.fromDDL(CURATED_SCHEMA).fieldNames()
    return spark.table(curated_table).select(*columns)


def _tables(spark: SparkSession) -> tuple[str, str, str, str]:
    database = new_name("orders")
    return (
        f"{database}.order_lines",
        f"{database}.order_lines_quarantine",
        new_folder(spark, f"order-lines/{database}"),
        new_folder(spark, f"warehouse/{database}"),
    )


# --------------------------------------------------------------------- jobs


def ingest_order_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read order lines with the declared schema and replace the curated table.

    A file with a missing, renamed or retyped column fails the job before
    anything is written.
    """
    check_stored_schema(spark, base_dir, "order_sales", ORDER_SALES_SCHEMA)
    curated, quarantine, folder, db_path = _tables(spark)
    source = raw_order_sales(spark, base_dir)
    return load_order_lines(spark, source, curated, quarantine, folder, None, db_path, replace=True)


def incremental_order_sales_load(spark: SparkSession, base_dir: str, runs: int = 4) -> DataFrame:
    """Load the order lines in ``runs`` load-time batches, then rerun once.

    Batch ends are the loaded_at quantiles of the source, estimated with a
    fixed-size sketch; the last run takes everything up to the newest row and
    the rerun finds no new rows.
    """
    source = raw_order_sales(spark, base_dir)
    curated, quarantine, folder, db_path = _tables(spark)
    probs = [i / runs for i in range(1, runs)]
    cuts = source.agg(F.percentile_approx(F.unix_micros("loaded_at"), probs, 1000)).first()[0] or []
    for cut in [*sorted(set(cuts)), None]:
        up_to = None if cut is None else F.timestamp_micros(F.lit(cut))
        load_order_lines(spark, source, curated, quarantine, folder, up_to, db_path)
    return load_order_lines(spark, source, curated, quarantine, folder, None, db_path)


# ------------------------------------------------------------- DuckDB oracles


INGEST_ORDER_SALES_SQL = f"""
SELECT * REPLACE (upper(trim(currency)) AS currency, upper(trim(sales_channel)) AS sales_channel,
                  upper(trim(order_status)) AS order_status),
       CAST(timezone('UTC', order_ts) AS DATE) AS order_date
FROM ({CURRENT_LINES_SQL}) WHERE unit_price IS NOT NULL AND order_status IS NOT NULL"""
