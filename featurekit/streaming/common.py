"""Shared pieces of the streaming jobs: file sources and run-to-completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from featurekit.sources.tables import table_path


def read_stream(
    spark: SparkSession,
    directory: str,
    schema: StructType | str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``directory`` (optionally only names matching
    ``file_glob``) as a stream with a declared schema.

    The stream's checkpoint records every consumed file, so a restarted query
    neither skips nor re-reads a file.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(directory)


def table_files(base_dir: str, name: str) -> str:
    """The files of raw table ``name``, be it stored as one file or as a folder of files.

    A stream accepts a plain path only for a folder, and a pattern for both.
    """
    return f"{table_path(base_dir, name).removesuffix('.parquet')}[.]parquet"


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, in as many micro-batches as the
    source limits allow, then stop. Progress is kept in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
