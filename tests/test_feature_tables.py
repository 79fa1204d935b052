"""Feature tables in key buckets: staged changes, untouched files and checks before publishing."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from featurekit.operators.drift import DriftError, at_most, column_statistics
from featurekit.plans import features as FT
from featurekit.plans import store_refresh
from featurekit.plans.stores import raw_store_item_counts
from featurekit.sources.feature_tables import create_feature_table, merge_features, publish, replace_keys, stage_merge, table_description
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql

CASES = [
    (FT.customer_feature_drift, FT.CUSTOMER_FEATURE_DRIFT_SQL),
    (FT.extend_location_features, FT.EXTEND_LOCATION_FEATURES_SQL),
    (store_refresh.refresh_store_item_features, store_refresh.REFRESH_STORE_ITEM_FEATURES_SQL),
]


@pytest.mark.parametrize(("job", "sql"), CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql):
    assert assert_matches_sql(job(spark, data_dir("odd")), data_dir("odd"), sql) > 0


@pytest.fixture
def scores(spark, tmp_path):
    """A table of 200 made-up scores in 8 buckets."""
    name = f"fk_buckets_{os.path.basename(tmp_path).replace('-', '_')}.scores"
    rows = spark.range(200).withColumn("score", F.col("id") * 1.5)
    create_feature_table(rows, name, "id", str(tmp_path / "scores"), "made-up scores", str(tmp_path / "db"), buckets=8)
    return name


def files_read(df) -> set[str]:
    return {r[0].split("/scores/")[1] for r in df.select(F.input_file_name()).distinct().collect()}


def test_a_merge_rewrites_only_the_buckets_of_its_keys(spark, scores, tmp_path):
    before = files_read(spark.table(scores))
    assert len(before) == 8
    merge_features(spark.createDataFrame([(7, -1.0, "new")], "id long, score double, tier string"), scores)
    after = files_read(spark.table(scores))
    assert len(after & before) == 7 and len(after) == 8
    assert len(glob.glob(str(tmp_path / "scores" / "v-*" / "*" / "*.parquet"))) == 9
    assert spark.table(scores).where("score < 0 and tier = 'new'").count() == spark.table(scores).where("tier is not null").count() == 1
    assert spark.table(scores).count() == 200 and table_description(spark, scores) == "made-up scores"


def test_replaced_keys_leave_other_buckets_alone(spark, scores):
    before = files_read(spark.table(scores))
    replace_keys(spark.createDataFrame([(7,)], "id long"), spark.createDataFrame([], "id long, score double"), scores)
    assert len(files_read(spark.table(scores)) & before) == 7
    assert spark.table(scores).count() == 199
    everything = spark.table(scores).select("id")
    assert replace_keys(everything, spark.createDataFrame([], "id long, score double"), scores).count() == 0
    assert merge_features(spark.createDataFrame([(1, 2.0)], "id long, score double"), scores).count() == 1


def test_staged_rows_are_invisible_until_published(spark, scores):
    staged = stage_merge(spark.createDataFrame([(7, -1.0), (500, -2.0)], "id long, score double"), scores)
    assert staged.rows(spark).count() == 201 and spark.table(scores).where("score < 0").isEmpty()
    publish(spark, staged)
    assert spark.table(scores).where("score < 0").count() == 2


def test_a_broken_refresh_never_becomes_visible(spark, scores):
    """The made-up load lost its decimal point; readers who look while it is checked see the old rows."""
    old = spark.table(scores).agg(F.sum("score")).first()[0]
    seen = []

    def check(before, after):
        seen.append(spark.table(scores).agg(F.sum("score")).first()[0])
        at_most(0.5)(before, after)

    broken = spark.range(200).withColumn("score", F.col("id") * 150.0)
    with pytest.raises(DriftError, match="score"):
        merge_features(broken, scores, check)
    assert seen == [old] and spark.table(scores).agg(F.sum("score")).first()[0] == old
    merge_features(spark.range(200).withColumn("score", F.col("id") * 1.6), scores, check)
    assert spark.table(scores).agg(F.sum("score")).first()[0] > old


def test_a_merge_that_dies_leaves_the_table(spark, scores):
    dying = spark.range(3).withColumn("score", F.raise_error(F.lit("made up")).cast("double"))
    with pytest.raises(PySparkException):
        merge_features(dying, scores)
    assert spark.table(scores).count() == 200


def test_store_features_without_a_location_are_quarantined(spark, tmp_path):
    """A store's features reach every location with its number, and merging again changes nothing."""
    places = spark.createDataFrame([(1, 10), (2, 10), (3, None)], "location_id long, location_number long")
    name = "fk_extend.places"
    create_feature_table(places, name, "location_id", str(tmp_path / "data"), "", str(tmp_path / "db"))
    sales = spark.createDataFrame([(1, 5), (9, 6)], "location_id long, n_orders long")
    stores = spark.createDataFrame([(10, 7), (11, 8)], "StoreID int, total_items long")
    expected = [(1, 10, 5, 7), (2, 10, None, 7), (3, None, None, None), (9, None, 6, None)]
    for _ in range(2):
        FT.extend_locations(sales, stores, name, str(tmp_path / "bad"))
        assert sorted(tuple(r) for r in spark.table(name).collect()) == expected
        assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "bad")).collect()] == [(11, 8)]


def test_statistics_of_columns_without_values(spark):
    rows = spark.createDataFrame([(float("nan"), None), (None, None)], "a double, b timestamp")
    found = {(r["column"], r["statistic"]): r["value"] for r in column_statistics(rows).collect()}
    assert found == {(c, s): 0.0 if s == "count" else None for c in "ab" for s in ("count", "mean", "q25", "q50", "q75")}


def test_store_refresh_resumes_after_a_stop(spark, monkeypatch, tmp_path):
    """A rerun starts behind the last month included, and one more run repeats nothing."""
    raw = raw_store_item_counts(spark, data_dir("odd"))
    raw = raw.where(F.coalesce(store_refresh.ymd_date("Date"), store_refresh.mdy_date("Date"), F.lit("2024-01-01").cast("date")) < "2024-05-01")
    places = ("fk_stores.run", "fk_stores.features", str(tmp_path / "data"), str(tmp_path / "runs"), str(tmp_path / "wh"))
    merge, merged = store_refresh.merge_features, []

    def dies_on_the_second(rows, name):
        merged.append(name)
        if len(merged) == 2:
            raise KeyboardInterrupt
        return merge(rows, name)

    monkeypatch.setattr(store_refresh, "merge_features", dies_on_the_second)
    with pytest.raises(KeyboardInterrupt):
        store_refresh.refresh_stores(spark, raw, *places)
    out = store_refresh.refresh_stores(spark, raw, *places)
    assert len(merged) == 4 and table_description(spark, places[1]) == store_refresh.STORE_DESCRIPTION
    latest = store_refresh.month_features(store_refresh.curate_reports(raw).where("Date is not null"))
    expected = latest.groupBy("StoreID").agg(F.max_by(F.struct(*latest.columns), "report_month").alias("row")).select("row.*")
    assert out.exceptAll(expected.select(*out.columns)).isEmpty() and out.count() == expected.count()
    store_refresh.refresh_stores(spark, raw, *places)
    assert len(merged) == 4
    assert spark.read.parquet(str(tmp_path / "runs" / "quarantine")).where("reason = 'undated'").count() > 0
