"""Publishing curated location rows: folders, catalog tables, registrations.

Each job writes below the shared job folder (see ``sources.storage``) and under
fresh catalog names, then returns the published rows read back lazily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.plans.curation import curate_locations
from featurekit.plans.locations import CURATED_LOCATIONS_SQL, curated_locations
from featurekit.sources.io import overwrite_table, read_path, read_table, register_table, write_path
from featurekit.sources.storage import new_folder, new_name


def ingest(spark: SparkSession, raw: DataFrame, table: str, database_location: str | None = None) -> DataFrame:
    """Curate the raw location rows and replace ``table`` with them.

    The curation is a single projection over the scan: no shuffle, and only the
    17 needed source columns are read. The table's database is created at
    ``database_location`` when absent. A rerun over the same input yields the
    same table.
    """
    overwrite_table(curate_locations(raw), table, database_location)
    return spark.table(table)


def curated_table(spark: SparkSession, base_dir: str) -> str:
    """Publish the curated rows as a new catalog table; return its name."""
    database = new_name("curated")
    name = f"{database}.locations"
    overwrite_table(curated_locations(spark, base_dir), name, new_folder(spark, f"warehouse/{database}"))
    return name


# --------------------------------------------------------------------- jobs


def ingest_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw locations to the curated table, replaced whole; the table read back."""
    return spark.table(curated_table(spark, base_dir))


def read_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The curated table read by its qualified name, written in another case."""
    name = curated_table(spark, base_dir)
    return read_table(spark, f"spark_catalog.{name}".upper())


def write_curated_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated rows written to a new folder that a second write may not replace."""
    path = write_path(curated_locations(spark, base_dir), new_folder(spark, "curated-once"))
    return read_path(spark, path, "parquet")


def overwrite_curated_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """A table first loaded with all curated rows, then replaced by epoch 6 only."""
    curated = curated_locations(spark, base_dir)
    database = new_name("curated")
    name = f"{database}.locations"
    location = new_folder(spark, f"warehouse/{database}")
    overwrite_table(curated, name, location)
    overwrite_table(curated.where(F.col("epoch_id") == 6), name, location)
    return spark.table(name)


def register_curated_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated files made queryable by name without copying them."""
    path = write_path(curated_locations(spark, base_dir), new_folder(spark, "curated-files"))
    return register_table(spark, new_name("curated_files"), path, "parquet")


# ------------------------------------------------------------- DuckDB oracles


CURATED_ROWS_SQL = CURATED_LOCATIONS_SQL
CURATED_EPOCH_6_SQL = f"SELECT * FROM ({CURATED_ROWS_SQL}) WHERE epoch_id = 6"
