import glob
import json
import math
import os

import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from featurekit.operators.scoring import classification_metrics, confusion_counts, regression_metrics
from featurekit.plans import models as M
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql

CASES = [
    (M.score_churn_linear, M.CHURN_SCORES_SQL),
    (M.score_churn_saved_model, M.CHURN_SCORES_SQL),
    (M.export_predictions_csv, M.CHURN_SCORES_SQL),
    (M.scoring_run, M.SCORING_RUN_SQL),
    (M.evaluate_classification, M.EVALUATE_CLASSIFICATION_SQL),
    (M.confusion_matrix, M.CONFUSION_MATRIX_SQL),
    (M.evaluate_regression, M.EVALUATE_REGRESSION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_model_job_matches_oracle(spark, scale, job, sql):
    base = data_dir(scale)
    assert_matches_sql(job(spark, base), base, sql)


def test_classification_metrics_small(spark):
    df = spark.createDataFrame(
        list(zip([1, 1, 1, 1, 0, 0, 0, 0, None], [1, 1, 0, 0, 1, 0, 0, 0, 1])), "label int, prediction int"
    )
    got = {r.metric: r.value for r in classification_metrics(df).collect()}
    assert got["accuracy"] == pytest.approx(0.625)
    assert got["precision"] == pytest.approx(2 / 3)
    assert got["recall"] == pytest.approx(0.5)
    assert got["f1"] == pytest.approx(0.571429, abs=1e-6)
    cm = {(r.label, r.prediction): r.n for r in confusion_counts(df).collect()}
    assert cm == {(0, 0): 3, (0, 1): 1, (1, 0): 2, (1, 1): 2}


def test_regression_metrics_small(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (3.0, 2.0), (6.0, 4.0)], "label double, prediction double")
    got = {r.metric: r.value for r in regression_metrics(df).collect()}
    assert got["mae"] == pytest.approx(1.0)
    assert got["mse"] == pytest.approx(1.5)
    assert got["rmse"] == pytest.approx(1.224745, abs=1e-6)
    assert got["r2"] == pytest.approx(0.571429, abs=1e-6)
    const = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "label double, prediction double")
    assert {r.metric: r.value for r in regression_metrics(const).collect()}["r2"] is None


def test_scoring_run_persists_everything(spark, tmp_path):
    folder = str(tmp_path / "run")
    preds = M.run_scoring(spark, data_dir("sf0.01"), folder)
    assert preds.count() > 0
    with open(glob.glob(os.path.join(folder, "predictions", "part-*.csv"))[0]) as fh:
        assert fh.readline().strip() == "customer_id,probability,prediction,churned"
    metrics = [json.loads(x) for f in sorted(glob.glob(os.path.join(folder, "metrics", "part-*.json"))) for x in open(f)]
    assert [m["metric"] for m in metrics] == ["accuracy", "f1", "precision", "recall"]
    params = [json.loads(x) for f in glob.glob(os.path.join(folder, "params", "part-*.json")) for x in open(f)]
    assert params[0]["params"]["threshold"] == "0.5"
    reloaded = PipelineModel.load(os.path.join(folder, "model"))
    again = M.churn_scores(M.churn_features(spark, data_dir("sf0.01")), reloaded)
    assert again.select("customer_id", "probability", "prediction").exceptAll(
        preds.select("customer_id", "probability", "prediction")
    ).count() == 0


def _auc(y, p):
    r = pd.Series(p).rank(method="average")
    pos = (pd.Series(y) == 1).values
    n1, n0 = pos.sum(), len(y) - pos.sum()
    return (r[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_churn_classifier_held_out_quality(spark):
    out = M.train_churn_classifier(spark, data_dir("sf0.1")).toPandas()
    assert len(out) >= 1000
    assert (out.customer_id % 5 == 0).all()
    assert out.probability.between(0, 1).all()
    assert _auc(out.churned.values, out.probability.values) >= 0.68


def test_spend_regressor_held_out_quality(spark):
    out = M.train_spend_regressor(spark, data_dir("sf0.1")).toPandas()
    assert len(out) >= 1000
    y, p = out.spend_next_90d, out.predicted_spend
    assert 1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum() >= 0.25


def test_multiclass_metrics_weighted_by_support(spark):
    from featurekit.operators.scoring import evaluate

    rows = [(0, 0), (0, 0), (0, 1), (1, 1), (1, 1), (2, 1), (2, 2), (2, 2), (None, 1)]
    df = spark.createDataFrame(rows, "label int, prediction int")
    got = {r.metric: r.value for r in evaluate(df, label="label", prediction="prediction", task="multiclass").collect()}
    # Per class (precision, recall, support): 0 -> (1, 2/3, 3), 1 -> (1/2, 1, 2), 2 -> (1, 2/3, 3).
    p = (1 * 3 + 0.5 * 2 + 1 * 3) / 8
    r = (2 / 3 * 3 + 1 * 2 + 2 / 3 * 3) / 8
    f = (0.8 * 3 + (2 / 3) * 2 + 0.8 * 3) / 8
    assert got["accuracy"] == pytest.approx(6 / 8)
    assert got["precision"] == pytest.approx(p)
    assert got["recall"] == pytest.approx(r)
    assert got["f1"] == pytest.approx(f)
    binary = evaluate(df.where("label < 2 AND prediction < 2"), label="label", prediction="prediction", task="binary")
    assert [r.metric for r in binary.collect()] == ["accuracy", "f1", "precision", "recall"]


def test_spend_run_can_be_repeated_from_its_folder(spark, tmp_path):
    """Everyone is scored, the saved model gives the same forecasts, and metrics cover unseen customers only."""
    base = data_dir("sf0.01")
    M.fit_spend_regressor(spark, base, str(tmp_path / "fitted"))
    run = str(tmp_path / "run")
    rows = {r["customer_id"]: r for r in M.run_spend_scoring(spark, base, str(tmp_path / "fitted"), run).collect()}
    features = M.churn_features(spark, base)
    again = PipelineModel.load(f"{run}/model").transform(features).select("customer_id", "prediction").collect()
    assert len(rows) == len(again) > 0
    assert all(rows[i]["predicted_spend"] == pytest.approx(p, rel=1e-12) for i, p in again)
    assert all(r["held_out"] == (i % 5 == 0) and not math.isnan(r["predicted_spend"]) for i, r in rows.items())
    pairs = [(r["spend_next_90d"], r["predicted_spend"]) for r in rows.values() if r["held_out"] and r["spend_next_90d"] is not None]
    mean = sum(y for y, _ in pairs) / len(pairs)
    r2 = 1 - sum((y - p) ** 2 for y, p in pairs) / sum((y - mean) ** 2 for y, _ in pairs)
    metrics = {r["metric"]: r["value"] for r in spark.read.json(f"{run}/metrics").collect()}
    assert sorted(metrics) == ["mae", "mse", "r2", "rmse"] and metrics["r2"] == pytest.approx(r2)
    assert metrics["mae"] == pytest.approx(sum(abs(y - p) for y, p in pairs) / len(pairs))
    assert spark.read.json(f"{run}/params").first()["params"]["model"] == "spend_regression"
