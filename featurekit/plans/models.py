"""Churn and spend models over customer order features.

The fixed churn model scores every loyalty customer with order history; runs
persist predictions, metrics, parameters and the model under a run id. The
trainable models fit Spark ML pipelines on a deterministic customer split.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.functions.dates import utc_date
from featurekit.operators.scoring import (
    CHURN_AS_OF,
    CHURN_DAYS_WEIGHT,
    CHURN_INTERCEPT,
    CHURN_ORDERS_WEIGHT,
    CHURN_THRESHOLD,
    classification_metrics,
    confusion_counts,
    linear_churn_model,
    regression_metrics,
    save_model,
    score,
    score_saved_model,
)
from featurekit.plans.sales import (
    COUNTED_LINES_SQL,
    CUSTOMER_ORDER_FEATURES_SQL,
    counted_lines,
    customer_features,
    raw_order_sales,
)
from featurekit.sources.io import export_csv, read_csv
from featurekit.sources.storage import new_folder
from featurekit.sources.tables import CHURN_LABELS_SCHEMA, read_named

SCORES_SCHEMA = "customer_id bigint, n_orders bigint, days_since_last int, probability double, prediction int"

# Spend in the 90 days ending on the as-of date is the baseline spend forecast.
SPEND_WINDOW_START = "2025-10-03"
SPEND_WINDOW_END = CHURN_AS_OF

# Customers whose id is divisible by this are held out from training.
HOLDOUT_MODULUS = 5


def churn_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_named(spark, base_dir, "churn_labels", CHURN_LABELS_SCHEMA)


def with_days_since_last(features: DataFrame, as_of: str = CHURN_AS_OF) -> DataFrame:
    """Days from the UTC date of the last order to ``as_of``."""
    return features.withColumn(
        "days_since_last", F.datediff(F.lit(as_of).cast("date"), utc_date("last_order_ts")).cast("int")
    )


def churn_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_days_since_last(customer_features(raw_order_sales(spark, base_dir)))


def churn_scores(features: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    inputs = features.select("customer_id", "n_orders", "days_since_last")
    return score(inputs, model or linear_churn_model())


def scores_with_labels(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores with the churn label (null when the customer has no label row)."""
    return scores.join(labels.select("customer_id", "churned"), "customer_id", "left").select(
        "customer_id", "probability", "prediction", "churned"
    )


def churn_parameters() -> dict[str, str]:
    return {
        "model": "linear_churn",
        "intercept": repr(CHURN_INTERCEPT),
        "days_weight": repr(CHURN_DAYS_WEIGHT),
        "orders_weight": repr(CHURN_ORDERS_WEIGHT),
        "threshold": repr(CHURN_THRESHOLD),
        "as_of": CHURN_AS_OF,
    }


def persist_run(
    scored: DataFrame,
    run_folder: str,
    model: PipelineModel,
    params: dict[str, str],
    evaluate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Persist one scoring run of any model below ``run_folder`` and return its predictions.

    Writes ``predictions/`` (CSV with a header), ``metrics/`` (JSON rows sorted
    by name, full precision), ``params/`` (JSON) and ``model/``. Predictions
    are written once and ``evaluate`` computes the metrics from the written files,
    so the scoring plan runs a single time and a lost executor only recomputes
    its own tasks.
    """
    spark = scored.sparkSession
    save_model(model, f"{run_folder}/model")
    export_csv(scored, f"{run_folder}/predictions")
    predictions = read_csv(spark, f"{run_folder}/predictions", scored.schema)
    evaluate(predictions).orderBy("metric").coalesce(1).write.mode("errorifexists").json(f"{run_folder}/metrics")
    spark.createDataFrame([(json.dumps(params, sort_keys=True),)], "params string").select(
        F.from_json("params", "map<string,string>").alias("params")
    ).coalesce(1).write.mode("errorifexists").json(f"{run_folder}/params")
    return predictions


def run_scoring(
    spark: SparkSession,
    base_dir: str,
    run_folder: str,
    model: PipelineModel | None = None,
    params: dict[str, str] | None = None,
) -> DataFrame:
    """Score all customers with a churn model and persist the run (see ``persist_run``)."""
    model = model or linear_churn_model()
    scored = scores_with_labels(
        churn_scores(churn_features(spark, base_dir), model), churn_labels(spark, base_dir)
    )
    return persist_run(
        scored, run_folder, model, params or churn_parameters(), lambda p: classification_metrics(p, "churned", "prediction")
    )


def run_spend_scoring(spark: SparkSession, base_dir: str, model_path: str, run_folder: str) -> DataFrame:
    """Forecast every customer's spend with a saved regression and persist the run.

    Only held-out customers with a label count in the metrics, since the model has seen the others.
    """
    model = PipelineModel.load(model_path)
    # A total that isn't a number says as little as a missing one.
    features = churn_features(spark, base_dir).withColumn("net_total", F.nanvl("net_total", F.lit(0.0)))
    labels = churn_labels(spark, base_dir).select("customer_id", "spend_next_90d")
    scored = model.transform(features).join(labels, "customer_id", "left").select(
        "customer_id",
        F.col("prediction").alias("predicted_spend"),
        "spend_next_90d",
        (F.col("customer_id") % HOLDOUT_MODULUS == 0).alias("held_out"),
    )
    params = {"model": "spend_regression", "model_path": model_path, "holdout_modulus": str(HOLDOUT_MODULUS), "as_of": CHURN_AS_OF}

    def evaluate(predictions: DataFrame) -> DataFrame:
        unseen = predictions.where("held_out and spend_next_90d is not null")
        return regression_metrics(unseen, "spend_next_90d", "predicted_spend")

    return persist_run(scored, run_folder, model, params, evaluate)


def spend_forecast(raw: DataFrame) -> DataFrame:
    """Baseline forecast: each customer's counted net sales in the last 90 days."""
    lines = counted_lines(raw, ["customer_id", "order_ts", "net_amount"]).where(F.col("customer_id").isNotNull())
    day = utc_date("order_ts")
    recent = (day >= F.lit(SPEND_WINDOW_START).cast("date")) & (day <= F.lit(SPEND_WINDOW_END).cast("date"))
    return lines.groupBy("customer_id").agg(
        F.coalesce(F.sum(F.when(recent, F.col("net_amount"))), F.lit(0.0)).alias("prediction")
    )


# ----------------------------------------------------------- trainable models

# Model inputs derived from the customer order features: counts, totals,
# recency and tenure, spend and order rates per 90 days of history, and an
# activity weight that decays with days since the last order.
_FIRST_DAY = "date_from_unix_date(CAST(floor(unix_micros(first_order_ts) / 86400000000D) AS INT))"
_HISTORY_DAYS = f"(CAST(datediff(DATE'{CHURN_AS_OF}', {_FIRST_DAY}) AS DOUBLE) + 1D)"
_FEATURE_SQL = (
    "SELECT *, CAST(n_orders AS DOUBLE) AS f_orders, CAST(n_lines AS DOUBLE) AS f_lines, "
    "coalesce(net_total, 0D) AS f_net, CAST(n_locations AS DOUBLE) AS f_locations, "
    "CAST(return_lines AS DOUBLE) AS f_returns, CAST(days_since_last AS DOUBLE) AS f_recency, "
    "(unix_micros(last_order_ts) - unix_micros(first_order_ts)) / 86400000000D AS f_tenure, "
    f"coalesce(net_total, 0D) / {_HISTORY_DAYS} * 90D AS f_rate, "
    f"CAST(n_orders AS DOUBLE) / {_HISTORY_DAYS} * 90D AS f_order_rate, "
    "exp(-CAST(days_since_last AS DOUBLE) / 90D) AS f_active FROM __THIS__"
)
_FEATURES = [
    "f_orders", "f_lines", "f_net", "f_locations", "f_returns", "f_recency", "f_tenure",
    "f_rate", "f_order_rate", "f_active",
]


def _labelled(spark: SparkSession, base_dir: str, label: str) -> DataFrame:
    labels = churn_labels(spark, base_dir).select("customer_id", label).where(F.col(label).isNotNull())
    return churn_features(spark, base_dir).join(labels, "customer_id")


def _split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    held_out = F.col("customer_id") % HOLDOUT_MODULUS == 0
    return df.where(~held_out), df.where(held_out)


def churn_classifier_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            SQLTransformer(statement=_FEATURE_SQL),
            VectorAssembler(inputCols=_FEATURES, outputCol="features"),
            GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=7),
        ]
    )


def spend_regressor_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            SQLTransformer(statement=_FEATURE_SQL),
            VectorAssembler(inputCols=_FEATURES, outputCol="features"),
            LinearRegression(labelCol="label", featuresCol="features"),
        ]
    )


def fit_churn_classifier(spark: SparkSession, base_dir: str, model_path: str) -> DataFrame:
    """Fit on the training customers, save the model, score the held-out ones."""
    train, test = _split(_labelled(spark, base_dir, "churned"))
    model = churn_classifier_pipeline().fit(train.withColumn("label", F.col("churned").cast("double")))
    save_model(model, model_path)
    scored = PipelineModel.load(model_path).transform(test)
    return scored.select(
        "customer_id", "churned", vector_to_array("probability")[1].alias("probability")
    )


def fit_spend_regressor(spark: SparkSession, base_dir: str, model_path: str) -> DataFrame:
    """Fit on the training customers, save the model, forecast the held-out ones."""
    train, test = _split(_labelled(spark, base_dir, "spend_next_90d"))
    model = spend_regressor_pipeline().fit(train.withColumn("label", F.col("spend_next_90d")))
    save_model(model, model_path)
    scored = PipelineModel.load(model_path).transform(test)
    return scored.select("customer_id", "spend_next_90d", F.col("prediction").alias("predicted_spend"))


# --------------------------------------------------------------------- jobs


def score_churn_linear(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fixed churn model probability and class for every customer with orders."""
    return churn_scores(churn_features(spark, base_dir))


def score_churn_saved_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the churn model as a run does, reload it and score with it."""
    path = save_model(linear_churn_model(), new_folder(spark, "churn-model"))
    features = churn_features(spark, base_dir).select("customer_id", "n_orders", "days_since_last")
    return score_saved_model(features, path)


def scoring_run(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Score, evaluate and persist one run of the churn model under a run id."""
    run_id = run_id or uuid.uuid4().hex
    return run_scoring(spark, base_dir, new_folder(spark, f"runs/{run_id}"))


def spend_scoring_run(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Score, evaluate and persist one run of the saved spend regression under a run id."""
    model_path = new_folder(spark, "spend-model")
    fit_spend_regressor(spark, base_dir, model_path)
    return run_spend_scoring(spark, base_dir, model_path, new_folder(spark, f"runs/{run_id or uuid.uuid4().hex}"))


def evaluate_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    scored = scores_with_labels(score_churn_linear(spark, base_dir), churn_labels(spark, base_dir))
    return classification_metrics(scored, "churned", "prediction").orderBy("metric")


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    scored = scores_with_labels(score_churn_linear(spark, base_dir), churn_labels(spark, base_dir))
    return confusion_counts(scored, "churned", "prediction")


def evaluate_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    forecast = spend_forecast(raw_order_sales(spark, base_dir))
    labels = churn_labels(spark, base_dir).select("customer_id", "spend_next_90d")
    return regression_metrics(forecast.join(labels, "customer_id"), "spend_next_90d", "prediction")


def export_predictions_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn predictions written as CSV with a header, read back with their schema."""
    path = export_csv(score_churn_linear(spark, base_dir), new_folder(spark, "predictions-csv"))
    return read_csv(spark, path, SCORES_SCHEMA)


def train_churn_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    return fit_churn_classifier(spark, base_dir, new_folder(spark, "churn-classifier"))


def train_spend_regressor(spark: SparkSession, base_dir: str) -> DataFrame:
    return fit_spend_regressor(spark, base_dir, new_folder(spark, "spend-regressor"))


# ------------------------------------------------------------- DuckDB oracles
# The same results stated in DuckDB SQL over the raw tables as views.

CHURN_SCORES_SQL = f"""
SELECT customer_id, n_orders, days_since_last, p AS probability,
       CAST(CASE WHEN p >= {CHURN_THRESHOLD!r} THEN 1 ELSE 0 END AS INTEGER) AS prediction
FROM (SELECT *, 1.0 / (1.0 + exp(-({CHURN_INTERCEPT!r} + {CHURN_DAYS_WEIGHT!r} * days_since_last
                                   + {CHURN_ORDERS_WEIGHT!r} * ln(1 + n_orders)))) AS p
      FROM (SELECT customer_id, n_orders,
                   CAST(DATE '{CHURN_AS_OF}' - CAST(timezone('UTC', last_order_ts) AS DATE) AS INTEGER)
                     AS days_since_last
            FROM ({CUSTOMER_ORDER_FEATURES_SQL})))"""

SCORING_RUN_SQL = f"""
SELECT s.customer_id, s.probability, s.prediction, l.churned
FROM ({CHURN_SCORES_SQL}) s LEFT JOIN churn_labels l USING (customer_id)"""

_EVALUATED_SQL = f"SELECT churned AS label, prediction FROM ({SCORING_RUN_SQL}) WHERE churned IS NOT NULL"

EVALUATE_CLASSIFICATION_SQL = f"""
WITH c AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = prediction) AS correct,
                  count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
                  count(*) FILTER (WHERE prediction = 1) AS pp,
                  count(*) FILTER (WHERE label = 1) AS ap FROM ({_EVALUATED_SQL})),
m AS (SELECT CASE WHEN n <> 0 THEN correct / n END AS accuracy,
             CASE WHEN pp <> 0 THEN tp / pp END AS precision,
             CASE WHEN ap <> 0 THEN tp / ap END AS recall FROM c)
SELECT 'accuracy' AS metric, CAST(accuracy AS DOUBLE) AS value FROM m
UNION ALL SELECT 'f1', CASE WHEN precision + recall <> 0
                            THEN 2 * precision * recall / (precision + recall) END FROM m
UNION ALL SELECT 'precision', precision FROM m
UNION ALL SELECT 'recall', recall FROM m"""

CONFUSION_MATRIX_SQL = f"""
SELECT CAST(g.label AS INTEGER) AS label, CAST(g.prediction AS INTEGER) AS prediction,
       count(e.label) AS n
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) g(label, prediction)
LEFT JOIN ({_EVALUATED_SQL}) e ON e.label = g.label AND e.prediction = g.prediction
GROUP BY g.label, g.prediction"""

EVALUATE_REGRESSION_SQL = f"""
WITH f AS (
  SELECT customer_id, coalesce(sum(net_amount) FILTER (
           WHERE CAST(timezone('UTC', order_ts) AS DATE) BETWEEN DATE '{SPEND_WINDOW_START}'
                                                              AND DATE '{SPEND_WINDOW_END}'), 0) AS prediction
  FROM ({COUNTED_LINES_SQL}) WHERE customer_id IS NOT NULL GROUP BY customer_id),
r AS (SELECT f.prediction, l.spend_next_90d AS label FROM f JOIN churn_labels l USING (customer_id)
      WHERE l.spend_next_90d IS NOT NULL),
a AS (SELECT avg(abs(prediction - label)) AS mae, avg((prediction - label) ^ 2) AS mse,
             sum((prediction - label) ^ 2) AS sse, sum((label - (SELECT avg(label) FROM r)) ^ 2) AS sst FROM r)
SELECT 'mae' AS metric, mae AS value FROM a
UNION ALL SELECT 'mse', mse FROM a
UNION ALL SELECT 'rmse', sqrt(mse) FROM a
UNION ALL SELECT 'r2', CASE WHEN sst <> 0 THEN 1 - sse / sst END FROM a"""
