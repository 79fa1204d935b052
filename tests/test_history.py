"""Features at past moments against plain recomputation."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from featurekit.operators.history import feature_history, held_in, signed_changes, totals_as_of, valid_versions
from featurekit.plans import history as H
from featurekit.plans.sales import customer_features, raw_order_sales
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql

CASES = [
    (H.customer_feature_history, H.CUSTOMER_FEATURE_HISTORY_SQL),
    (H.payload_feature_skew, H.PAYLOAD_FEATURE_SKEW_SQL),
]
START = dt.datetime(2024, 5, 1, 12, 0, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize(("job", "sql"), CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql):
    assert assert_matches_sql(job(spark, data_dir("odd")), data_dir("odd"), sql) > 0


def test_latest_month_end_equals_the_current_features(spark):
    raw = raw_order_sales(spark, data_dir("odd"))
    history = H.customer_history(raw)
    last = history.where(F.col("as_of_date") == history.agg(F.max("as_of_date")).first()[0]).drop("as_of_date")
    now = customer_features(raw)

    def rounded(df):
        return df.withColumn("net_total", F.round("net_total", 4)).select(*now.columns)

    assert rounded(last).exceptAll(rounded(now)).isEmpty() and rounded(now).exceptAll(rounded(last)).isEmpty()


def test_history_reads_its_input_twice_whatever_the_number_of_months(spark):
    """Once for the list of months, once for the lines; what follows reads the stored lines."""
    plan = H.customer_history(raw_order_sales(spark, data_dir("odd")))._jdf.queryExecution().executedPlan().toString()
    assert "order_sales.parquet" not in plan and "Join" not in plan


def test_requests_meet_changes_without_a_range_join(spark):
    plan = H.payload_feature_skew(spark, data_dir("odd"))._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


#: Made-up versions: entity, key, load period, element and value; a null entity stands for a row that no longer counts.
versions = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 3), st.integers(0, 6), st.integers(0, 2), st.none() | st.integers(-5, 5)),
    max_size=12,
    unique_by=lambda r: (r[1], r[2]),
)


def valid_at(rows, moment):
    newest = {}
    for row in sorted(rows, key=lambda r: r[2]):
        if row[2] <= moment:
            newest[row[1]] = row
    groups = defaultdict(list)
    for row in newest.values():
        if row[0] is not None:
            groups[row[0]].append(row)
    return groups


@settings(max_examples=15, deadline=None)
@given(rows=versions)
def test_history_equals_one_run_per_period(spark, rows):
    df = spark.createDataFrame(rows, "entity string, key int, loaded int, element int, value int")
    held = held_in(valid_versions(df, ["key"], "loaded", F.col("loaded")).where("entity is not null").drop("loaded"))
    features = {"total": ("sum", F.col("value")), "least": ("min", F.col("value")), "most": ("max", F.col("value"))}
    periods = [0, 2, 3, 5, 6]
    found = {(r["period"], r["entity"]): tuple(r)[2:] for r in feature_history(held, "entity", periods, features, {"n": "element"}).collect()}
    expected = {}
    for period in periods:
        for entity, group in valid_at(rows, period).items():
            known = [r[4] for r in group if r[4] is not None]
            expected[period, entity] = (
                sum(known) if known else None, min(known, default=None), max(known, default=None), len({r[3] for r in group})
            )
    assert found == expected


@settings(max_examples=15, deadline=None)
@given(rows=versions, asked=st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.none() | st.integers(-1, 8)), max_size=6))
def test_totals_equal_one_run_per_request(spark, rows, asked):
    """Loads and requests are 25 minutes apart or at the same instant, so hours hold several or none."""

    def at(step):
        return None if step is None else START + dt.timedelta(minutes=25 * step)

    df = spark.createDataFrame([(e, k, at(p), x, v) for e, k, p, x, v in rows], "entity string, key int, loaded timestamp, element int, value int")
    changes = signed_changes(valid_versions(df, ["key"], "loaded").where("entity is not null"), "entity", "element", F.col("value"))
    requests = spark.createDataFrame([(i, e, at(p)) for i, (e, p) in enumerate(asked)], "id int, entity string, asked timestamp")
    found = totals_as_of(changes, requests, "entity", "asked", ["elements", "amount", "present"]).collect()
    assert len(found) == len(asked)
    for row in found:
        entity, step = asked[row["id"]]
        group = valid_at(rows, step).get(entity, []) if step is not None else []
        values = [r[4] for r in group if r[4] is not None]
        assert (row["elements"] or 0, row["amount"] or 0, row["present"] or 0) == (len({r[3] for r in group}), sum(values), len(values))


def test_history_deals_rows_out_before_it_aggregates_them(spark, tmp_path):
    """No aggregate runs on a whole input split, where its memory would follow the size of the files."""
    rows = [(f"e{i % 7}", i, i % 5, i % 3, i) for i in range(100)]
    spark.createDataFrame(rows, "entity string, key int, loaded int, element int, value int").write.parquet(f"{tmp_path}/rows")
    versions = valid_versions(spark.read.parquet(f"{tmp_path}/rows"), ["key"], "loaded", F.col("loaded"))
    held_in(versions).write.parquet(f"{tmp_path}/held")
    held = spark.read.parquet(f"{tmp_path}/held")
    for df in (versions, feature_history(held, "entity", [1, 4], {"total": ("sum", F.col("value"))}, {"n": "element"})):
        *above, _ = df._jdf.queryExecution().executedPlan().toString().split("FileScan")
        assert above and not any("Aggregate" in part[part.rindex("Exchange") :] for part in above)
