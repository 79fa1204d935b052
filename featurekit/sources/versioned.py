"""Tables published as whole versions.

A new version is written to a fresh folder below the table's base folder and
the catalog table is then repointed to it in one statement. Readers see the
old or the new version, never a mix, and a failed write leaves the published
version untouched. One writer per table at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from featurekit.sources.io import quote_ident, quote_literal


def table_location(spark: SparkSession, name: str) -> str | None:
    """The folder a catalog table currently points to, or None if absent."""
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_ident(name)}").collect()
    return next((r["data_type"] for r in rows if r["col_name"] == "Location"), None)


def point_table(spark: SparkSession, name: str, path: str, schema: StructType | None = None) -> None:
    """Create external table ``name`` over ``path``, or repoint it there."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {quote_ident(name)} SET LOCATION {quote_literal(path)}")
        spark.catalog.refreshTable(name)
    elif schema is not None:
        spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
    else:
        spark.catalog.createTable(name, path=path, source="parquet")


def write_version(df: DataFrame, base: str) -> str:
    """Write ``df`` to a fresh version folder below ``base``; return the folder."""
    version = f"{base.rstrip('/')}/v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(version)
    return version


def publish(df: DataFrame, name: str, base: str) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` and repoint the table."""
    spark = df.sparkSession
    version = write_version(df, base)
    point_table(spark, name, version, df.schema)
    return spark.table(name)


def read_or_empty(spark: SparkSession, name: str, schema: StructType | str) -> DataFrame:
    """The table's rows, or an empty frame of ``schema`` when it does not exist yet."""
    if spark.catalog.tableExists(name):
        return spark.table(name)
    st = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    return spark.createDataFrame([], st)


def _partition_spec(column: str, value) -> str:
    return f"{quote_ident(column)} = {quote_literal(str(value))}"


def point_partitions(
    spark: SparkSession,
    name: str,
    root: str,
    column: str,
    touched: list,
    schema: StructType,
    base: str,
) -> None:
    """Point the ``touched`` partitions of table ``name`` at ``root/column=value``.

    ``root`` holds the complete new contents of exactly the touched partitions,
    one ``column=value`` folder each. Each touched partition is pointed there,
    or dropped when it has no folder; untouched partitions keep theirs, so the
    work is proportional to what changed. The table is created (partitioned
    by ``column``, over an empty folder below ``base``) when absent.

    Partitions switch one by one: existing ones are repointed, new ones added,
    emptied ones dropped last. At no moment is a row missing from the table that
    the old and the new contents both hold, so a job that is stopped in between
    can redo its work from the table and its input.
    """
    table = quote_ident(name)
    if not spark.catalog.tableExists(name):
        cols = ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(
            f"CREATE TABLE {table} ({cols}) USING parquet PARTITIONED BY ({quote_ident(column)}) "
            f"LOCATION {quote_literal(base.rstrip('/') + '/root')}"
        )
    try:
        present = spark.read.schema(schema).parquet(root).select(column).distinct().collect()
        written = {str(r[0]) for r in present}
    except AnalysisException:  # no partition folder was written
        written = set()
    existing = {row[0].split("=", 1)[1] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    values = sorted({str(v) for v in touched})
    for value in sorted(set(values) & written):
        spec = f"PARTITION ({_partition_spec(column, value)})"
        folder = quote_literal(f"{root}/{column}={value}")
        if value in existing:
            spark.sql(f"ALTER TABLE {table} {spec} SET LOCATION {folder}")
        else:
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {spec} LOCATION {folder}")
    for value in sorted((set(values) & existing) - written):
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({_partition_spec(column, value)})")
    spark.catalog.refreshTable(name)


def publish_partitions(
    df: DataFrame,
    name: str,
    base: str,
    column: str,
    touched: list,
    schema: StructType,
) -> None:
    """Replace the ``touched`` partitions of table ``name`` with the rows of ``df``,
    which hold their complete new contents (see ``point_partitions``)."""
    version = f"{base.rstrip('/')}/v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").partitionBy(column).parquet(version)
    point_partitions(df.sparkSession, name, version, column, touched, schema, base)
