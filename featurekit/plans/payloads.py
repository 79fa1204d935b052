"""Jobs over the JSON feature payloads received by the scoring service."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from featurekit.functions.dates import utc_date
from featurekit.operators.dedup import latest_by_key
from featurekit.operators.payloads import contract_frame, validate_payloads
from featurekit.plans.curation import curate_locations
from featurekit.plans.locations import CURATED_LOCATIONS_SQL
from featurekit.plans.models import churn_labels
from featurekit.plans.sales import customer_features, raw_order_sales
from featurekit.sources.storage import new_folder
from featurekit.sources.tables import FEATURE_PAYLOADS_SCHEMA, read_named

# Feature schema of scoring payloads, in order.
PAYLOAD_FEATURES = StructType(
    [
        StructField("location_id", LongType()),
        StructField("order_count", LongType()),
        StructField("avg_ticket", DoubleType()),
        StructField("channel", StringType()),
    ]
)
CONTRACT_SCHEMA = "position int, feature string, item_type string, required boolean, nullable_items boolean"


def raw_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_named(spark, base_dir, "feature_payloads", FEATURE_PAYLOADS_SCHEMA)


def checked_payloads(raw: DataFrame) -> DataFrame:
    """Every payload row with its errors and validity (repeats kept)."""
    return validate_payloads(raw, "payload", PAYLOAD_FEATURES).select(
        "request_id", "received_at", "model_name", "errors", "is_valid"
    )


def error_summary(checked: DataFrame) -> DataFrame:
    """Distinct requests per error text; valid requests do not appear."""
    return (
        checked.select("request_id", F.explode("errors").alias("error"))
        .groupBy("error")
        .agg(F.count_distinct("request_id").alias("n_requests"))
    )


def payload_positions(raw: DataFrame, features: StructType = PAYLOAD_FEATURES) -> DataFrame:
    """Valid payloads as one row per array position (from 0), with typed features.

    Arrays of unequal length are aligned by position and padded with nulls. A
    request sent again counts once, as it was received last.
    """
    valid = validate_payloads(raw, "payload", features).where("is_valid")
    valid = valid.select("request_id", "received_at", "model_name", "payload")
    valid = latest_by_key(valid, ["request_id"], F.struct("received_at", "model_name", "payload"))
    v = F.try_parse_json("payload")
    arrays = F.arrays_zip(
        *[F.try_variant_get(v, f"$.{f.name}", f"array<{f.dataType.simpleString()}>").alias(f.name) for f in features]
    )
    return valid.select(
        "request_id", "received_at", "model_name", F.posexplode(arrays).alias("position", "item")
    ).select(
        "request_id",
        "received_at",
        "model_name",
        "position",
        *[F.col("item")[f.name].alias(f.name) for f in features],
    )


def _model_inputs(n_orders: str, average: Column) -> list[Column]:
    return [F.log1p(F.col(n_orders)).alias("log_orders"), average.alias("average_ticket")]


def train_payload_model(features: DataFrame, labels: DataFrame) -> LogisticRegressionModel:
    """Churn from what payloads carry: the number of orders and the average ticket.

    Maximum likelihood without a penalty, over all labelled customers with a known total.
    """
    known = features.join(labels.select("customer_id", "churned").where("churned is not null"), "customer_id")
    known = known.where("net_total is not null and not isnan(net_total)")
    rows = known.select(*_model_inputs("n_orders", F.col("net_total") / F.col("n_orders")), F.col("churned").cast("double").alias("label"))
    # Each step of the fit reads the rows again, and a lost executor must not recompute them from raw lines.
    path = new_folder(features.sparkSession, "payload-model-rows")
    rows.write.parquet(path)
    rows = features.sparkSession.read.schema(rows.schema).parquet(path)
    vectors = VectorAssembler(inputCols=["log_orders", "average_ticket"], outputCol="features").transform(rows)
    return LogisticRegression(maxIter=200, tol=1e-12).fit(vectors)


def score_positions(positions: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add the model's ``probability`` of churn and its ``prediction`` (1 from 0.5).

    Both are null where the order count or the average ticket is, or the count is negative.
    """
    terms = zip(model.coefficients.tolist(), _model_inputs("order_count", F.col("avg_ticket")), strict=True)
    z = sum((F.lit(weight) * value for weight, value in terms), F.lit(model.intercept))
    return positions.withColumn("probability", F.when(F.col("order_count") >= 0, 1 / (1 + F.exp(-z)))).withColumn(
        "prediction", (F.col("probability") >= 0.5).cast("int")
    )


# --------------------------------------------------------------------- jobs


def validate_payloads_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return checked_payloads(raw_payloads(spark, base_dir))


def payload_error_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return error_summary(checked_payloads(raw_payloads(spark, base_dir)))


def payload_contract_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Derive the payload contract of the curated location rows, as stored, and write it as JSON."""
    contract = contract_frame(spark, curate_locations(read_named(spark, base_dir, "locations")).schema)
    path = new_folder(spark, "payload-contract")
    contract.coalesce(1).write.mode("errorifexists").json(path)
    return spark.read.schema(CONTRACT_SCHEMA).json(path)


def score_payload_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn scores for every position of every valid request."""
    model = train_payload_model(customer_features(raw_order_sales(spark, base_dir)), churn_labels(spark, base_dir))
    return score_positions(payload_positions(raw_payloads(spark, base_dir)), model)


# ------------------------------------------------------------- DuckDB oracles

_TYPE_OK = {
    "integer": "json_type(x) IN ('BIGINT', 'UBIGINT', 'NULL')",
    "number": "json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')",
    "string": "json_type(x) IN ('VARCHAR', 'NULL')",
}


def _feature_error_sql(name: str, item_type: str) -> str:
    return (
        f"CASE WHEN json_type(pj, '$.{name}') IS NULL THEN 'missing:{name}' "
        f"WHEN json_type(pj, '$.{name}') <> 'ARRAY' THEN 'not_array:{name}' "
        f"WHEN list_bool_or([NOT ({_TYPE_OK[item_type]}) FOR x IN json_extract(pj, '$.{name}[*]')]) "
        f"THEN 'bad_item:{name}' END"
    )


_ERRORS_SQL = (
    "CASE WHEN pj IS NULL OR json_type(pj) <> 'OBJECT' "
    "THEN ['malformed'] ELSE list_filter(["
    + ", ".join(
        _feature_error_sql(n, t)
        for n, t in [("location_id", "integer"), ("order_count", "integer"), ("avg_ticket", "number"), ("channel", "string")]
    )
    + "], lambda e: e IS NOT NULL) END"
)

VALIDATE_PAYLOADS_SQL = f"""
SELECT request_id, received_at, model_name, errors, len(errors) = 0 AS is_valid
FROM (SELECT *, {_ERRORS_SQL} AS errors
      FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS pj FROM feature_payloads))"""

PAYLOAD_ERROR_SUMMARY_SQL = f"""
SELECT error, count(DISTINCT request_id) AS n_requests
FROM (SELECT request_id, unnest(errors) AS error FROM ({VALIDATE_PAYLOADS_SQL}))
GROUP BY error"""


# --------------------------------------------------------- scoring mix job


def scores_by_model(scored: DataFrame) -> DataFrame:
    """Per model and UTC day of receipt: requests, scored positions, mean churn
    probability and the share of positions predicted to churn."""
    return scored.groupBy("model_name", utc_date("received_at").alias("received_date")).agg(
        F.count_distinct("request_id").alias("n_requests"),
        F.count(F.lit(1)).alias("n_positions"),
        F.avg("probability").alias("avg_probability"),
        F.avg(F.col("prediction").cast("double")).alias("churn_share"),
    )


def payload_scores_by_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return scores_by_model(score_payload_rows(spark, base_dir))


PAYLOAD_CONTRACT_CHECK_SQL = f"""
SELECT CAST(row_number() OVER () AS INTEGER) AS position, column_name AS feature,
       CASE WHEN column_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'HUGEINT') THEN 'integer'
            WHEN column_type IN ('FLOAT', 'DOUBLE') OR column_type LIKE 'DECIMAL%' THEN 'number'
            WHEN column_type = 'BOOLEAN' THEN 'boolean'
            ELSE 'string' END AS item_type,
       true AS required, true AS nullable_items
FROM (DESCRIBE ({CURATED_LOCATIONS_SQL}))"""
