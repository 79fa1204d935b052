import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featurekit.functions.payloads import payload_errors
from featurekit.operators.payloads import validate_payloads
from featurekit.plans import payloads as P
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [(P.validate_payloads_job, P.VALIDATE_PAYLOADS_SQL), (P.payload_error_summary, P.PAYLOAD_ERROR_SUMMARY_SQL)],
    ids=["validate_payloads", "payload_error_summary"],
)
def test_payload_job_matches_oracle(spark, scale, job, sql):
    base = data_dir(scale)
    assert_matches_sql(job(spark, base), base, sql)


CASES = [
    ('{"a":[1,null],"b":["x","y"]}', []),
    ('{"a":[],"b":["x"],"extra":1}', []),
    ('{"b":["x"]}', ["missing:a"]),
    ('{"a":1,"b":["x"]}', ["not_array:a"]),
    ('{"a":null,"b":["x"]}', ["not_array:a"]),
    ('{"a":[1.5],"b":["x"]}', ["bad_item:a"]),
    ('{"a":[1.0],"b":["x"]}', ["bad_item:a"]),
    ('{"a":[1e2],"b":["x"]}', ["bad_item:a"]),
    ('{"a":[123456789012345678901234567890],"b":[]}', []),
    ('{"a":["1"],"b":[2]}', ["bad_item:a", "bad_item:b"]),
    ('{"a":[1],"b":["x"],"c":[1, 2.5, null]}', []),
    ('{"a":[1],"b":["x"],"c":["1"]}', []),
    ("[1]", ["malformed"]),
    ("oops", ["malformed"]),
    ('{"a":[1,2', ["malformed"]),
    ("null", ["malformed"]),
    ('"text"', ["malformed"]),
]


def test_payload_rules_on_small_cases(spark):
    schema = StructType.fromDDL("a bigint, b string")
    rows = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(CASES)], "i int, payload string")
    out = {r["i"]: list(r["errors"]) for r in validate_payloads(rows, "payload", schema).collect()}
    assert out == {i: e for i, (_, e) in enumerate(CASES)}

    schema_c = StructType.fromDDL("a bigint, b string, c double")
    got = {
        r["i"]: list(r["errors"])
        for r in validate_payloads(rows.where("i IN (10, 11)"), "payload", schema_c).collect()
    }
    assert got == {10: [], 11: ["bad_item:c"]}


def test_contract_matches_oracle(spark):
    base = data_dir("sf0.01")
    assert_matches_sql(P.payload_contract_check(spark, base), base, P.PAYLOAD_CONTRACT_CHECK_SQL)


def test_contract_from_curated_schema(spark):
    rows = P.payload_contract_check(spark, data_dir("sf0.001")).orderBy("position").collect()
    assert len(rows) == 17
    assert (rows[0]["feature"], rows[0]["item_type"]) == ("processed_timestamp", "string")
    assert (rows[2]["feature"], rows[2]["item_type"]) == ("epoch_id", "integer")
    assert all(r["required"] and r["nullable_items"] for r in rows)


def test_payload_positions_cover_every_item(spark):
    base = data_dir("sf0.01")
    scored = P.score_payload_rows(spark, base)
    valid = P.validate_payloads_job(spark, base).where("is_valid").count()
    per_request = scored.groupBy("request_id", "received_at").count().count()
    assert per_request <= valid
    assert scored.where("probability < 0 OR probability > 1").count() == 0


def test_scores_by_model_totals(spark):
    base = data_dir("sf0.01")
    mix = P.payload_scores_by_model(spark, base)
    positions = P.score_payload_rows(spark, base).count()
    assert mix.agg({"n_positions": "sum"}).first()[0] == positions
    assert mix.where("churn_share < 0 OR churn_share > 1").count() == 0


def _newton(rows):
    """Logistic regression by Newton steps: the plain form of what the job fits."""
    import numpy as np

    x = np.array([[1.0, np.log1p(n), total / n] for n, total, _ in rows])
    y = np.array([float(label) for *_, label in rows])
    w = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p))
    return w


def test_payload_positions_match_a_python_recount(spark):
    import json
    import math

    from featurekit.plans.models import churn_labels
    from featurekit.plans.sales import customer_features, raw_order_sales

    base = data_dir("sf0.01")
    known = customer_features(raw_order_sales(spark, base)).join(churn_labels(spark, base), "customer_id")
    known = known.where("churned is not null and net_total is not null").select("n_orders", "net_total", "churned")
    w = _newton([tuple(r) for r in known.collect()])
    checked = {r["request_id"]: r["is_valid"] for r in P.validate_payloads_job(spark, base).collect()}
    raw = spark.read.parquet(f"{base}/feature_payloads.parquet").dropDuplicates(["request_id"]).collect()
    expected = {}
    for r in raw:
        if not checked[r["request_id"]]:
            continue
        obj = json.loads(r["payload"])
        arrays = [obj[f] for f in ("location_id", "order_count", "avg_ticket", "channel")]
        for i in range(max(len(a) for a in arrays)):
            count, ticket = (a[i] if i < len(a) else None for a in arrays[1:3])
            p = None
            if count is not None and ticket is not None and count >= 0:
                p = 1 / (1 + math.exp(-(w[0] + w[1] * math.log1p(count) + w[2] * ticket)))
            expected[(r["request_id"], i)] = p
    rows = P.score_payload_rows(spark, base).collect()
    got = {(r["request_id"], r["position"]): r["probability"] for r in rows}
    assert len(rows) == len(got)
    assert got.keys() == expected.keys()
    for k, p in expected.items():
        assert (got[k] is None and p is None) or got[k] == pytest.approx(p, abs=1e-5)


def test_payload_scores_reach_both_classes(spark):
    """Made-up requests: a customer with many orders and one with few, who churn differently."""
    features = spark.createDataFrame(
        [(i, 1 + i % 9, 20.0 * (1 + i % 9) + i % 7) for i in range(200)], "customer_id long, n_orders long, net_total double"
    )
    labels = spark.createDataFrame([(i, int(i % 9 < 4) if i % 10 else int(i % 9 >= 4)) for i in range(200)], "customer_id long, churned int")
    model = P.train_payload_model(features, labels)
    rows = [(1, 20.0), (9, 20.0), (-1, 20.0), (None, 20.0), (3, None)]
    scored = P.score_positions(spark.createDataFrame(rows, "order_count long, avg_ticket double"), model).collect()
    assert [r["prediction"] for r in scored] == [1, 0, None, None, None]



def test_a_fraction_never_passes_as_integer(spark):
    """Made-up payloads with numbers at and beyond 64 bits."""
    integers = ["1234567890123456789", "-99999999999999999999", "12", "null", '123456789012345678901234567890']
    others = ["1234567890123456789.0", "12345678901234567890.00", "-1234567890123456789.5", "1.0", "1e20", '"12"', "1234567890123456789e0"]
    rows = spark.createDataFrame([(t, f'{{"a": [1234567890123456789, {t}]}}') for t in integers + others], "t string, p string")
    found = dict(rows.select("t", payload_errors(F.col("p"), [("a", "integer")])).collect())
    assert found == {t: [] for t in integers} | {t: ["bad_item:a"] for t in others}


def test_contract_follows_the_stored_table(spark, tmp_path):
    stored = spark.read.parquet(os.path.join(data_dir("odd"), "locations.parquet"))
    changed = stored.withColumn("epoch_id", F.col("epoch_id").cast("string")).withColumn("location_number", F.lit(1.5))
    changed.write.parquet(str(tmp_path / "locations.parquet"))
    kinds = {r["feature"]: r["item_type"] for r in P.payload_contract_check(spark, str(tmp_path)).collect()}
    assert (kinds["epoch_id"], kinds["location_number"], kinds["location_id"]) == ("string", "number", "integer")
