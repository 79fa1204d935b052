"""Scoring payloads validated as they arrive, routed to a table or quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurekit.plans.payloads import checked_payloads
from featurekit.sources.storage import new_folder
from featurekit.sources.tables import FEATURE_PAYLOADS_SCHEMA
from featurekit.streaming.common import read_stream, run_available, table_files

CHECKED_SCHEMA = "request_id string, received_at timestamp, model_name string, errors array<string>, is_valid boolean"


def validate_payload_stream(
    spark: SparkSession,
    source_dir: str,
    folder: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Validate arriving payloads; append valid rows to ``valid/`` and invalid
    ones, with their errors, to ``quarantine/``.

    Each micro-batch overwrites only its own folder in both outputs, so a
    batch replayed after a stop replaces its earlier partial output: every
    input row lands exactly once.
    """
    stream = checked_payloads(read_stream(spark, source_dir, FEATURE_PAYLOADS_SCHEMA, file_glob, max_files_per_trigger))

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.where("is_valid").write.mode("overwrite").parquet(f"{folder}/valid/batch={batch_id}")
        batch.where("NOT is_valid").write.mode("overwrite").parquet(f"{folder}/quarantine/batch={batch_id}")
        batch.unpersist()

    run_available(stream.writeStream.foreachBatch(route), checkpoint)
    schema = CHECKED_SCHEMA + ", batch bigint"
    valid = spark.read.schema(schema).parquet(f"{folder}/valid").drop("batch")
    quarantine = spark.read.schema(schema).parquet(f"{folder}/quarantine").drop("batch")
    return valid, quarantine


def stream_payload_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid and quarantined payload rows of the payload stream, together."""
    folder = new_folder(spark, "stream-payloads")
    valid, quarantine = validate_payload_stream(
        spark, table_files(base_dir, "feature_payloads"), folder, f"{folder}/checkpoint"
    )
    return valid.unionByName(quarantine)
