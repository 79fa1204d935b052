"""Scoring-payload contracts: derive them from a feature schema and check payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featurekit.functions.payloads import item_type_of, payload_errors


def payload_contract(schema: StructType) -> list[tuple[str, str]]:
    """``[(feature, item_type), ...]`` in column order for a feature schema."""
    return [(f.name, item_type_of(f.dataType)) for f in schema.fields]


def contract_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """The payload contract of ``schema`` as rows: every feature is a required
    array whose items may be null."""
    rows = [
        (i + 1, name, item_type, True, True) for i, (name, item_type) in enumerate(payload_contract(schema))
    ]
    return spark.createDataFrame(
        rows, "position int, feature string, item_type string, required boolean, nullable_items boolean"
    )


def validate_payloads(payloads: DataFrame, json_column: str, feature_schema: StructType) -> DataFrame:
    """Add ``errors array<string>`` and ``is_valid`` to every payload row."""
    errors = payload_errors(F.col(json_column), payload_contract(feature_schema))
    return payloads.withColumn("errors", errors).withColumn("is_valid", F.size("errors") == 0)
