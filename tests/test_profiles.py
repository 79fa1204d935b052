import glob
import os

import pytest

from featurekit.operators import profiling
from featurekit.operators.profiling import distinct_counts, exact_quantiles, histogram, numeric_stats, top_values
from featurekit.plans import profiles as PR
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql, duck

CASES = [
    (PR.profile_table_summary, PR.PROFILE_TABLE_SUMMARY_SQL),
    (PR.profile_column_summary, PR.PROFILE_COLUMN_SUMMARY_SQL),
    (PR.profile_top_values, PR.PROFILE_TOP_VALUES_SQL),
    (PR.profile_histogram, PR.PROFILE_HISTOGRAM_SQL),
    (PR.profile_correlations, PR.PROFILE_CORRELATIONS_SQL),
    (PR.profile_report, PR.PROFILE_REPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_profile_job_matches_oracle(spark, scale, job, sql):
    base = data_dir(scale)
    assert_matches_sql(job(spark, base), base, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_numeric_stats_match_oracle(spark, scale):
    base = data_dir(scale)
    got = {r["column"]: r for r in PR.profile_numeric_stats(spark, base).collect()}
    rel = duck(base).sql(PR.PROFILE_NUMERIC_STATS_SQL)
    cols = rel.columns
    for row in rel.fetchall():
        exp = dict(zip(cols, row))
        g = got[exp["column"]]
        for k in cols[1:]:
            if exp[k] is None:
                assert g[k] is None, (exp["column"], k)
                continue
            # Higher moments of large offset values lose digits in any engine.
            tol = 1e-5 if k in ("skewness", "kurtosis") else 1e-9
            assert g[k] == pytest.approx(exp[k], rel=tol, abs=1e-6), (exp["column"], k, g[k], exp[k])


def test_profile_of_small_column(spark):
    # x = 1, 2, 2, 5, 20, NULL, NaN
    df = spark.createDataFrame([(1.0,), (2.0,), (2.0,), (5.0,), (20.0,), (None,), (float("nan"),)], "x double")
    s = numeric_stats(df, ["x"]).first()
    assert s["n"] == 5 and s["mean"] == pytest.approx(6.0) and s["q50"] == pytest.approx(2.0)
    assert s["q95"] == pytest.approx(17.0)
    assert s["skewness"] == pytest.approx(2.050348, abs=1e-6)
    assert s["kurtosis"] == pytest.approx(4.261765, abs=1e-6)
    top = top_values(df, ["x"], 10).first()
    assert (top["value"], top["count"]) == ("2.0", 2)
    bins = {r["bin"]: r["n"] for r in histogram(df, ["x"], 2).collect()}
    assert bins == {1: 4, 2: 1}


@pytest.mark.parametrize("buckets", [1, 3, 100])
def test_exact_quantiles_do_not_depend_on_bucketing(spark, buckets):
    df = spark.createDataFrame([(float(v % 17) * 1.5, float(v)) for v in range(1000)] + [(None, None)], "a double, b double")
    got = exact_quantiles(df, ["a", "b"], [0.0, 0.05, 0.5, 0.95, 1.0], buckets=max(2, buckets)).collect()
    import numpy as np

    a = np.array([float(v % 17) * 1.5 for v in range(1000)])
    b = np.arange(1000, dtype=float)
    for r in got:
        xs = a if r["column"] == "a" else b
        expect = np.quantile(xs, [0.0, 0.05, 0.5, 0.95, 1.0])
        assert [r[f"q{i}"] for i in range(5)] == pytest.approx(list(expect))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_profile_quantiles_rank_tolerance(spark, scale):
    base = data_dir(scale)
    con = duck(base)
    rows = PR.approx_profile_quantiles(spark, base).collect()
    assert sorted(r["column"] for r in rows) == sorted(PR.AMOUNT_COLUMNS)
    for r in rows:
        c = r["column"]
        xs = sorted(
            v for (v,) in con.sql(f"SELECT CAST({c} AS DOUBLE) FROM order_sales WHERE {c} IS NOT NULL AND NOT isnan({c})").fetchall()
        )
        n = len(xs)
        assert r["n"] == n
        for name, p in zip(["q05", "q25", "q50", "q75", "q95"], [5, 25, 50, 75, 95]):
            target = -(-p * n // 100)
            ranks = [i + 1 for i, x in enumerate(xs) if x == r[name]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_report_files_written(spark, tmp_path):
    df = spark.read.parquet(os.path.join(data_dir("sf0.001"), "order_sales.parquet"))
    out = PR.write_report(df, str(tmp_path / "report"))
    assert out is df
    for name in ["table_summary", "column_summary", "numeric_stats", "top_values", "histogram", "correlations"]:
        assert glob.glob(str(tmp_path / "report" / name / "part-*.json"))


def test_exact_quantiles_with_a_hot_value(spark):
    import numpy as np

    values = [1.0] * 700 + [float(v) for v in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "a double")
    got = exact_quantiles(df, ["a"], [0.05, 0.25, 0.5, 0.75, 0.95], buckets=10).first()
    assert [got[f"q{i}"] for i in range(5)] == pytest.approx(list(np.quantile(values, [0.05, 0.25, 0.5, 0.75, 0.95])))


def test_infinite_values_keep_their_place_in_quantiles(spark):
    df = spark.createDataFrame([(x,) for x in (float("-inf"), 1.0, 2.0, 3.0, float("inf"))] * 3, "x double")
    row = exact_quantiles(df, ["x"], [0.0, 0.5, 1.0]).first()
    assert tuple(row)[2:] == (float("-inf"), 2.0, float("inf"))


def test_distinct_timestamps_do_not_depend_on_the_session_time_zone(spark):
    # 05:30 and 06:30 UTC are both 01:30 in New York on the day that summer time ends.
    df = spark.createDataFrame([(1762061400 + 3600 * i,) for i in range(3)], "s long").selectExpr("timestamp_seconds(s) AS t")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert distinct_counts(df, ["t"]).first()["n_distinct"] == 3
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_crowded_ranges_are_cut_again(spark, monkeypatch):
    """With room for 20 values in a range, 5,000 values and a frequent one need several rounds."""
    monkeypatch.setattr(profiling, "RANGE_VALUES", 20)
    values = [float(i * i) for i in range(5000)] + [777.0] * 3000 + [float("inf"), float("-inf")]
    df = spark.createDataFrame([(v, None) for v in values], "a double, b double")
    probs = [0.0, 0.1, 0.37, 0.5, 0.999, 1.0]
    found = {r["column"]: list(r)[2:] for r in exact_quantiles(df, ["a", "b"], probs, buckets=5).collect()}
    ordered = sorted(values)
    for p, got in zip(probs, found["a"], strict=True):
        at = p * (len(ordered) - 1)
        low, high = ordered[int(at)], ordered[min(int(at) + 1, len(ordered) - 1)]
        assert got == low or low <= got <= high
    assert found["a"][0] == float("-inf") and found["a"][-1] == float("inf") and found["b"] == [None] * len(probs)
