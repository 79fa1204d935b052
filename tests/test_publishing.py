import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from featurekit.plans import features as FT
from featurekit.plans import publish as P
from featurekit.plans import sales as S
from featurekit.plans.locations import curated_locations
from featurekit.sources.feature_tables import (
    KeyViolationError,
    create_feature_table,
    merge_features,
    table_description,
    table_keys,
    upsert,
)
from featurekit.sources.io import read_table, register_table, write_path
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql

CASES = [
    (P.ingest_locations, P.CURATED_ROWS_SQL),
    (P.read_feature_table, P.CURATED_ROWS_SQL),
    (P.write_curated_once, P.CURATED_ROWS_SQL),
    (P.register_curated_files, P.CURATED_ROWS_SQL),
    (P.overwrite_curated_table, P.CURATED_EPOCH_6_SQL),
    (FT.create_location_feature_table, FT.CREATE_LOCATION_FEATURE_TABLE_SQL),
    (FT.merge_location_features, FT.MERGE_LOCATION_FEATURES_SQL),
    (FT.feature_merge_audit, FT.FEATURE_MERGE_AUDIT_SQL),
    (FT.refresh_location_features, FT.REFRESH_LOCATION_FEATURES_SQL),
    (FT.customer_feature_refresh, S.CUSTOMER_ORDER_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_publishing_job_matches_oracle(spark, job, sql):
    base = data_dir("odd")
    assert_matches_sql(job(spark, base), base, sql)


def test_missing_table_is_an_error(spark):
    with pytest.raises(LookupError):
        read_table(spark, "no_such_db.no_such_table")


def test_second_write_fails_and_keeps_first(spark, tmp_path):
    df = spark.range(5)
    path = str(tmp_path / "once")
    write_path(df, path)
    with pytest.raises(AnalysisException):
        write_path(spark.range(7), path)
    assert spark.read.parquet(path).count() == 5


def test_registered_files_survive_drop(spark, tmp_path):
    path = str(tmp_path / "files")
    write_path(spark.range(3), path)
    register_table(spark, "registered_range", path)
    assert spark.table("registered_range").count() == 3
    spark.sql("DROP TABLE registered_range")
    assert spark.read.parquet(path).count() == 3


def _target_source(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (3, "c", 30)], "id bigint, name string, score int")
    source = spark.createDataFrame([(2, 25, "x"), (3, None, "y"), (4, 40, "z")], "id bigint, score int, tier string")
    return target, source


def test_upsert_rules(spark):
    target, source = _target_source(spark)
    got = sorted(tuple(r) for r in upsert(target, source, "id").collect())
    assert got == [(1, "a", 10, None), (2, "b", 25, "x"), (3, "c", None, "y"), (4, None, 40, "z")]
    # Idempotent: merging the same source again changes nothing.
    again = sorted(tuple(r) for r in upsert(upsert(target, source, "id"), source, "id").collect())
    assert again == got
    empty = upsert(target, source.limit(0), "id")
    assert sorted(tuple(r) for r in empty.collect()) == [(1, "a", 10, None), (2, "b", 20, None), (3, "c", 30, None)]


def test_feature_table_failures_leave_it_unchanged(spark, tmp_path):
    target, _ = _target_source(spark)
    name = "fk_test_db.scores"
    create_feature_table(target, name, "id", str(tmp_path / "scores"), "test scores", str(tmp_path / "db"))
    assert table_keys(spark, name) == ["id"]
    assert table_description(spark, name) == "test scores"
    # Creating again with the same key changes nothing; another key fails.
    create_feature_table(target.limit(1), name, "id", str(tmp_path / "other"))
    assert spark.table(name).count() == 3
    with pytest.raises(ValueError):
        create_feature_table(target, name, "name", str(tmp_path / "other"))
    repeated = spark.createDataFrame([(5, "e", 1), (5, "f", 2)], "id bigint, name string, score int")
    null_key = spark.createDataFrame([(None, "e", 1)], "id bigint, name string, score int")
    wrong_type = spark.createDataFrame([(1, "a", "ten")], "id bigint, name string, score string")
    for bad in (repeated, null_key):
        with pytest.raises(KeyViolationError):
            merge_features(bad, name)
    with pytest.raises(TypeError):
        merge_features(wrong_type, name)
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [(1, "a", 10), (2, "b", 20), (3, "c", 30)]
    _, source = _target_source(spark)
    merged = merge_features(source, name)
    assert sorted(tuple(r) for r in merged.collect()) == [
        (1, "a", 10, None), (2, "b", 25, "x"), (3, "c", None, "y"), (4, None, 40, "z")
    ]
    # Null or repeated keys fail before anything is written.
    with pytest.raises(KeyViolationError):
        create_feature_table(repeated, "fk_test_db.bad", "id", str(tmp_path / "bad"))
    assert not os.path.exists(tmp_path / "bad")


def test_ingest_plans_without_shuffle_and_prunes_columns(spark):
    plan = curated_locations(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "location_city" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_existing_database_keeps_first_location(spark, tmp_path):
    from featurekit.sources.io import ensure_database

    ensure_database(spark, "fk_loc_db", str(tmp_path / "first"))
    ensure_database(spark, "fk_loc_db", str(tmp_path / "second"))
    loc = [r for r in spark.sql("DESCRIBE DATABASE fk_loc_db").collect() if r[0] == "Location"][0][1]
    assert loc.endswith("first")
    df = curated_locations(spark, data_dir("sf0.001"))
    assert df.where(F.col("epoch_id") == 6).count() <= df.count()
