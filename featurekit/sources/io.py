"""Reading and writing tables by path and by catalog name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from featurekit.sources.storage import new_folder


def quote_ident(name: str) -> str:
    """Quote a possibly qualified identifier for use in SQL DDL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def quote_literal(text: str) -> str:
    """Quote a string literal for use in SQL DDL."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def read_path(
    spark: SparkSession,
    path: str,
    format: str = "parquet",
    schema: StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read a whole table stored at ``path`` in ``format``.

    Nothing is filtered, trimmed or cast: repeats, nulls, column order and types
    stay as stored. The frame is lazy, so a caller's later filters and
    projections still reach the scan.
    """
    reader = spark.read.format(format).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by (qualified) name; a missing table is an error.

    Name parts match without regard to case, also in a session that resolves
    identifiers case-sensitively (catalog names are stored in lower case).
    """
    for candidate in dict.fromkeys([name, name.lower()]):
        if spark.catalog.tableExists(candidate):
            return spark.table(candidate)
    raise LookupError(f"table {name} does not exist")


def write_path(
    df: DataFrame, path: str, format: str = "parquet", mode: str = "errorifexists", **options: str
) -> str:
    """Write ``df`` to ``path``. By default an existing path fails the write."""
    df.write.format(format).mode(mode).options(**options).save(path)
    return path


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` at ``location`` if absent; an existing one keeps its location."""
    ddl = f"CREATE DATABASE IF NOT EXISTS {quote_ident(database)}"
    if location:
        ddl += f" LOCATION {quote_literal(location)}"
    spark.sql(ddl)


def _takes_files(spark: SparkSession, name: str, df: DataFrame, format: str) -> bool:
    """Whether table ``name`` can be pointed at files of ``df``: same columns and format, no partitions."""
    if not spark.catalog.tableExists(name) or spark.table(name).dtypes != df.dtypes:
        return False
    rows = [(r["col_name"], r["data_type"]) for r in spark.sql(f"DESCRIBE TABLE EXTENDED {quote_ident(name)}").collect()]
    return ("Provider", format.lower()) in rows and not any(c == "# Partition Information" for c, _ in rows)


def overwrite_table(
    df: DataFrame,
    name: str,
    database_location: str | None = None,
    format: str = "parquet",
) -> str:
    """Replace the contents of table ``name`` with ``df``.

    The table's database is created at ``database_location`` when absent. The
    rows are written to a new folder, and the table is pointed there once they
    are complete: a failed write leaves the old contents in place. A table with
    other columns, another format or partitions is created anew.
    """
    spark = df.sparkSession
    parts = name.split(".")
    if len(parts) >= 2:
        ensure_database(spark, parts[-2], database_location)
    path = new_folder(spark, f"tables/{parts[-1]}")
    df.write.format(format).save(path)
    if _takes_files(spark, name, df, format):
        spark.sql(f"ALTER TABLE {quote_ident(name)} SET LOCATION {quote_literal(path)}")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {quote_ident(name)}")
        spark.catalog.createTable(name, path=path, source=format, schema=df.schema)
    return name


def register_table(spark: SparkSession, name: str, path: str, format: str = "parquet") -> DataFrame:
    """Make existing files at ``path`` queryable as ``name`` without copying them.

    The table is external: dropping it later keeps the files.
    """
    spark.catalog.createTable(name, path=path, source=format)
    return spark.table(name)


# CSV options under which nulls, empty strings, padding and embedded line
# breaks all survive a write and a read back.
CSV_NULL_TOKEN = "\\N"
_CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": CSV_NULL_TOKEN,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": CSV_NULL_TOKEN,
    "emptyValue": "",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def export_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as CSV part files with a header line and no index column."""
    df.write.mode(mode).options(**_CSV_WRITE_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV written by :func:`export_csv` back with a declared schema."""
    return spark.read.schema(schema).options(**_CSV_READ_OPTIONS).csv(path)
