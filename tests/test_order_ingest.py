import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featurekit.plans import order_ingest as O
from featurekit.plans.sales import raw_order_sales
from featurekit.sources.storage import new_folder, new_name
from featurekit.sources.tables import ORDER_SALES_SCHEMA
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("job", [O.ingest_order_sales, O.incremental_order_sales_load])
def test_order_line_loads_match_oracle(spark, job):
    base = data_dir("odd")
    assert_matches_sql(job(spark, base), base, O.INGEST_ORDER_SALES_SQL)


def test_incremental_load_resumes_after_a_stop(spark):
    base = data_dir("odd")
    source = raw_order_sales(spark, base)
    db = new_name("orders_test")
    curated, quarantine = f"{db}.lines", f"{db}.quarantine"
    folder = new_folder(spark, "orders-test")
    cuts = [r[0] for r in source.select(F.percentile_approx("loaded_at", [0.3, 0.6], 100)).collect()][0]
    O.load_order_lines(spark, source, curated, quarantine, folder, cuts[0])
    mark_1 = O.committed_mark(spark, curated)

    class Stop(Exception):
        pass

    # A run that stops after writing its data but before publishing it.
    original = O.point_partitions
    calls = []

    def stop_after_first(*args, **kwargs):
        # Publish the curated months, then stop before the quarantine and the mark.
        if calls:
            raise Stop()
        calls.append(1)
        return original(*args, **kwargs)

    O.point_partitions = stop_after_first
    try:
        with pytest.raises(Stop):
            O.load_order_lines(spark, source, curated, quarantine, folder, cuts[1])
    finally:
        O.point_partitions = original
    assert O.committed_mark(spark, curated) == mark_1
    O.load_order_lines(spark, source, curated, quarantine, folder, cuts[1])
    O.load_order_lines(spark, source, curated, quarantine, folder)
    mark_final = O.committed_mark(spark, curated)
    out = O.load_order_lines(spark, source, curated, quarantine, folder)
    assert O.committed_mark(spark, curated) == mark_final
    assert_matches_sql(out, base, O.INGEST_ORDER_SALES_SQL)
    reasons = {r[0] for r in spark.table(quarantine).select("reason").distinct().collect()}
    assert reasons <= {"null_unit_price", "null_order_status"}


def test_declared_schema_mismatch_fails(spark, tmp_path):
    path = str(tmp_path / "bad")
    spark.createDataFrame([("x", 1)], "order_id string, line_number int").write.parquet(path + "/order_sales.parquet")
    with pytest.raises(Exception):
        raw_order_sales(spark, path).collect()


def test_incremental_load_with_daily_partitions(spark):
    base = data_dir("odd")
    source = raw_order_sales(spark, base)
    db = new_name("orders_daily")
    folder = new_folder(spark, "orders-daily")
    cut = source.select(F.percentile_approx("loaded_at", 0.5, 100)).first()[0]
    O.load_order_lines(spark, source, f"{db}.lines", f"{db}.quarantine", folder, cut, grain="day")
    out = O.load_order_lines(spark, source, f"{db}.lines", f"{db}.quarantine", folder, grain="day")
    assert_matches_sql(out, base, O.INGEST_ORDER_SALES_SQL)


def test_merges_spread_over_more_tasks_as_the_table_grows(spark, monkeypatch):
    """With room for 100 lines in a task, 1,500 stored and 500 new lines take about 20 tasks."""
    monkeypatch.setattr(O, "TASK_ROWS", 100)
    known = {
        "order_id": F.col("id"), "line_number": F.lit(1), "unit_price": F.lit(2.0), "order_status": F.lit("COMPLETED"),
        "order_ts": F.timestamp_seconds(F.lit(1_700_000_000)), "loaded_at": F.timestamp_seconds(F.col("id") + 1_700_000_000),
    }
    fields = StructType.fromDDL(ORDER_SALES_SCHEMA)
    source = spark.range(2000).select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in fields])
    db, folder = new_name("orders_spread"), new_folder(spark, "orders-spread")
    for some in (source.where("order_id < 1500"), source):
        out = O.load_order_lines(spark, some, f"{db}.lines", f"{db}.quarantine", folder)
    assert out.count() == out.select("order_id").distinct().count() == 2000
    assert len(out.inputFiles()) > 15
