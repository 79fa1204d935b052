"""Published tables after stops, reruns and failures."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from featurekit.functions.payloads import payload_errors
from featurekit.plans import features, order_ingest
from featurekit.plans.locations import raw_locations
from featurekit.plans.sales import raw_order_sales
from featurekit.sources.io import overwrite_table
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql


class Stopped(Exception):
    """Stands for a job that dies."""


def stop_at(monkeypatch, statement: int, after: bool) -> None:
    """Die before or after the given ALTER TABLE statement, counted from 0."""
    seen, run = [0], SparkSession.sql

    def sql(self, query, *args, **kwargs):
        if not query.startswith("ALTER TABLE"):
            return run(self, query, *args, **kwargs)
        seen[0] += 1
        if seen[0] - 1 == statement and not after:
            raise Stopped
        found = run(self, query, *args, **kwargs)
        if seen[0] - 1 == statement:
            raise Stopped
        return found

    monkeypatch.setattr(SparkSession, "sql", sql)


@pytest.mark.parametrize(("statement", "after"), [(0, False), (0, True), (3, True), (9, True)])
def test_order_load_stopped_while_publishing_loses_no_line(spark, monkeypatch, tmp_path, statement, after):
    database = f"fk_stop_{statement}_{int(after)}"
    source = raw_order_sales(spark, data_dir("odd"))
    tables = (f"{database}.lines", f"{database}.bad", str(tmp_path / "data"))
    half = source.agg(F.percentile_approx("loaded_at", 0.5)).first()[0]
    order_ingest.load_order_lines(spark, source, *tables, half, str(tmp_path / "wh"))
    with monkeypatch.context() as patch:
        stop_at(patch, statement, after)
        with pytest.raises(Stopped):
            order_ingest.load_order_lines(spark, source, *tables)
    out = order_ingest.load_order_lines(spark, source, *tables)
    assert_matches_sql(out, data_dir("odd"), order_ingest.INGEST_ORDER_SALES_SQL)


def test_replacing_load_follows_a_smaller_source(spark, tmp_path):
    source = raw_order_sales(spark, data_dir("odd"))
    tables = ("fk_replace.lines", "fk_replace.bad", str(tmp_path / "data"), None, str(tmp_path / "wh"))
    every = order_ingest.load_order_lines(spark, source, *tables, replace=True).count()
    few = order_ingest.load_order_lines(spark, source.where("order_id % 2 = 0"), *tables, replace=True)
    assert 0 < few.count() < every and few.where("order_id % 2 <> 0").isEmpty()


def test_renamed_column_fails_the_load(spark, tmp_path):
    stored = spark.read.parquet(os.path.join(data_dir("odd"), "order_sales.parquet"))
    stored.withColumnRenamed("unit_price", "price").write.parquet(str(tmp_path / "order_sales.parquet"))
    with pytest.raises(ValueError, match="unit_price"):
        order_ingest.ingest_order_sales(spark, str(tmp_path))


def test_refresh_resumes_after_a_stop_and_repeats_nothing(spark, monkeypatch, tmp_path):
    raw = raw_locations(spark, data_dir("odd"))
    places = ("fk_resume.run", "fk_resume.features", str(tmp_path / "data"), str(tmp_path / "bad"), str(tmp_path / "wh"))
    merge, calls = features.merge_features, []

    def dies_on_the_third(good, name):
        calls.append(name)
        if len(calls) == 3:
            raise Stopped
        return merge(good, name)

    monkeypatch.setattr(features, "merge_features", dies_on_the_third)
    with pytest.raises(Stopped):
        features.refresh_locations(spark, raw, *places)
    assert features.applied_epoch(spark, "fk_resume.features") == 3
    out = features.refresh_locations(spark, raw, *places)
    assert_matches_sql(out, data_dir("odd"), features.REFRESH_LOCATION_FEATURES_SQL)
    quarantined = spark.read.parquet(str(tmp_path / "bad")).count()
    merges = len(calls)
    features.refresh_locations(spark, raw, *places)
    assert len(calls) == merges and spark.read.parquet(str(tmp_path / "bad")).count() == quarantined


def test_failed_overwrite_keeps_the_old_rows(spark, tmp_path):
    overwrite_table(spark.range(5), "fk_over.numbers", str(tmp_path / "wh"))
    with pytest.raises(PySparkException):
        overwrite_table(spark.range(3).select(F.raise_error(F.lit("made up")).cast("long").alias("id")), "fk_over.numbers")
    assert spark.table("fk_over.numbers").count() == 5
    overwrite_table(spark.table("fk_over.numbers").where("id > 1"), "fk_over.numbers")
    assert spark.table("fk_over.numbers").count() == 3
    overwrite_table(spark.range(2).withColumn("b", F.lit("x")), "fk_over.numbers")
    assert spark.table("fk_over.numbers").columns == ["id", "b"]


def test_overwrite_in_another_format_is_readable(spark, tmp_path):
    for rows, kind in ((5, "parquet"), (4, "json"), (3, "orc"), (2, "parquet")):
        overwrite_table(spark.range(rows), "fk_kinds.numbers", str(tmp_path / "wh"), kind)
        assert spark.table("fk_kinds.numbers").count() == rows
    parts = spark.range(6).selectExpr("id", "id % 2 as half")
    parts.write.partitionBy("half").saveAsTable("fk_kinds.halves", path=str(tmp_path / "halves"))
    overwrite_table(spark.table("fk_kinds.halves").where("id > 1"), "fk_kinds.halves")
    assert spark.table("fk_kinds.halves").count() == 4


def test_text_around_a_payload_object_is_malformed(spark):
    texts = ['{"a":[1]}', ' {"a":[1]} ', '{"a":[1]} trailing', '{"a":[1]}{"a":[2]}', '{"a":[1]},{"a":[2]}', '{"a":[1]}],[{"a":[2]}', '[{"a":[1]}]', "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = {r["i"]: r["e"] for r in rows.select("i", payload_errors(F.col("t"), [("a", "integer")]).alias("e")).collect()}
    assert found == {0: [], 1: []} | {i: ["malformed"] for i in range(2, 9)}
