"""Batch scoring and evaluation with Spark ML.

Models are Spark ML ``PipelineModel`` objects, so scoring is ``transform`` on
the executors and a model saved with ``write().save`` reloads anywhere. The
fixed churn model is a pipeline of SQL stages: its formula runs as generated
JVM code with no Python in the scoring path.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The fixed churn model: z = intercept + days_weight * days_since_last
#                               + orders_weight * ln(1 + n_orders),
# probability = 1 / (1 + e^-z), class 1 when probability >= threshold.
CHURN_INTERCEPT = -1.0
CHURN_DAYS_WEIGHT = 0.02
CHURN_ORDERS_WEIGHT = -0.3
CHURN_THRESHOLD = 0.5
# Date from which days since the last order are counted.
CHURN_AS_OF = "2025-12-31"


def linear_churn_model(
    intercept: float = CHURN_INTERCEPT,
    days_weight: float = CHURN_DAYS_WEIGHT,
    orders_weight: float = CHURN_ORDERS_WEIGHT,
    threshold: float = CHURN_THRESHOLD,
) -> PipelineModel:
    """The fixed logistic churn model over ``days_since_last`` and ``n_orders``."""
    z = (
        f"({float(intercept)!r}D + {float(days_weight)!r}D * days_since_last"
        f" + {float(orders_weight)!r}D * ln(1 + n_orders))"
    )
    probability = SQLTransformer(
        statement=f"SELECT *, CAST(1.0D / (1.0D + exp(-{z})) AS DOUBLE) AS probability FROM __THIS__"
    )
    prediction = SQLTransformer(
        statement=(
            "SELECT *, CAST(CASE WHEN probability >= "
            f"{float(threshold)!r}D THEN 1 ELSE 0 END AS INT) AS prediction FROM __THIS__"
        )
    )
    return PipelineModel(stages=[probability, prediction])


def score(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the model's outputs to every row; input rows and columns are kept."""
    return model.transform(df)


def save_model(model: PipelineModel, path: str) -> str:
    """Save a pipeline model to a new folder."""
    model.write().save(path)
    return path


def score_saved_model(df: DataFrame, path: str) -> DataFrame:
    """Score ``df`` with the pipeline model saved at ``path``."""
    return PipelineModel.load(path).transform(df)


def _metric_rows(values: dict[str, F.Column], base: DataFrame) -> DataFrame:
    names = sorted(values)
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return base.select(*[values[n].cast("double").alias(n) for n in names]).selectExpr(
        f"stack({len(names)}, {pairs}) AS (metric, value)"
    )


def classification_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Accuracy, precision, recall and F1 for class 1, one row per metric by name.

    Rows with a null label or prediction are left out; a zero denominator gives null.
    """
    y, p = F.col(label), F.col(prediction)
    agg = df.where(y.isNotNull() & p.isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(y == p).alias("correct"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if(p == 1).alias("pp"),
        F.count_if(y == 1).alias("ap"),
    )

    def ratio(a: str, b: str) -> F.Column:
        return F.when(F.col(b) != 0, F.col(a) / F.col(b))

    prec, rec = ratio("tp", "pp"), ratio("tp", "ap")
    f1 = F.when((prec + rec) != 0, 2 * prec * rec / (prec + rec))
    return _metric_rows(
        {"accuracy": ratio("correct", "n"), "precision": prec, "recall": rec, "f1": f1}, agg
    )


def regression_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """MAE, MSE, RMSE and R-squared (null when the labels are constant)."""
    y, p = F.col(label), F.col(prediction)
    err = p - y
    agg = df.where(y.isNotNull() & p.isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.sum(err * err).alias("sse"),
        (F.var_pop(y) * F.count(y)).alias("sst"),
    )
    r2 = F.when(F.col("sst") != 0, 1 - F.col("sse") / F.col("sst"))
    return _metric_rows({"mae": F.col("mae"), "mse": F.col("mse"), "rmse": F.sqrt("mse"), "r2": r2}, agg)


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows per (label, prediction) in {0,1} x {0,1}, all four present."""
    y, p = F.col(label), F.col(prediction)
    agg = df.where(y.isNotNull()).agg(
        *[
            F.count_if((y == a) & (p == b)).alias(f"n_{a}_{b}")
            for a in (0, 1)
            for b in (0, 1)
        ]
    )
    return agg.selectExpr(
        "stack(4, 0, 0, n_0_0, 0, 1, n_0_1, 1, 0, n_1_0, 1, 1, n_1_1) AS (label, prediction, n)"
    ).select(F.col("label").cast("int"), F.col("prediction").cast("int"), F.col("n").cast("bigint"))


def multiclass_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Accuracy, and precision, recall and F1 weighted by class support.

    Everything is derived from the (label, prediction) count table, whose size
    is bounded by the square of the number of classes.
    """
    y, p = F.col(label), F.col(prediction)
    counts = df.where(y.isNotNull() & p.isNotNull()).groupBy(y.alias("y"), p.alias("p")).agg(
        F.count(F.lit(1)).alias("cnt")
    )
    actual = counts.groupBy(F.col("y").alias("c")).agg(F.sum("cnt").alias("ap"))
    predicted = counts.groupBy(F.col("p").alias("c")).agg(F.sum("cnt").alias("pp"))
    hits = counts.where(F.col("y") == F.col("p")).select(F.col("y").alias("c"), F.col("cnt").alias("tp"))
    per_class = (
        actual.join(predicted, "c", "full")
        .join(hits, "c", "left")
        .select(
            "c",
            F.coalesce("ap", F.lit(0)).alias("ap"),
            F.coalesce("pp", F.lit(0)).alias("pp"),
            F.coalesce("tp", F.lit(0)).alias("tp"),
        )
        .withColumn("prec", F.when(F.col("pp") != 0, F.col("tp") / F.col("pp")).otherwise(F.lit(0.0)))
        .withColumn("rec", F.when(F.col("ap") != 0, F.col("tp") / F.col("ap")).otherwise(F.lit(0.0)))
        .withColumn(
            "f1",
            F.when(
                (F.col("prec") + F.col("rec")) != 0,
                2 * F.col("prec") * F.col("rec") / (F.col("prec") + F.col("rec")),
            ).otherwise(F.lit(0.0)),
        )
    )
    agg = per_class.agg(
        F.sum("ap").alias("n"),
        F.sum("tp").alias("correct"),
        F.sum(F.col("prec") * F.col("ap")).alias("wp"),
        F.sum(F.col("rec") * F.col("ap")).alias("wr"),
        F.sum(F.col("f1") * F.col("ap")).alias("wf"),
    )

    def weighted(c: str) -> F.Column:
        return F.when(F.col("n") != 0, F.col(c) / F.col("n"))

    return _metric_rows(
        {
            "accuracy": weighted("correct"),
            "precision": weighted("wp"),
            "recall": weighted("wr"),
            "f1": weighted("wf"),
        },
        agg,
    )


def evaluate(df: DataFrame, *, label: str, prediction: str, task: str) -> DataFrame:
    """Named metrics as (metric, value) rows sorted by name.

    ``task`` is 'binary' (class 1), 'multiclass' (weighted by support) or
    'regression'. Rows with a null on either side are left out.
    """
    if task == "binary":
        out = classification_metrics(df, label, prediction)
    elif task == "multiclass":
        out = multiclass_metrics(df, label, prediction)
    elif task == "regression":
        out = regression_metrics(df, label, prediction)
    else:
        raise ValueError(f"unknown task {task!r}")
    return out.orderBy("metric")
