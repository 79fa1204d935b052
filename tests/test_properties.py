"""Properties that must hold whatever the data layout."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from featurekit.operators.profiling import histogram
from featurekit.plans import curation
from featurekit.plans.locations import latest_snapshot, raw_locations, version_history
from featurekit.plans.sales import customer_features, daily_sales, raw_order_sales
from featurekit.sources.feature_tables import upsert
from tests.conftest import data_dir


def _norm(v):
    return round(v, 6) if isinstance(v, float) else v


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("parts", [1, 7])
def test_order_line_results_do_not_depend_on_partitioning(spark, parts):
    raw = raw_order_sales(spark, data_dir("odd"))
    reshuffled = raw.repartition(parts, "sku")
    assert _rows(customer_features(reshuffled)) == _rows(customer_features(raw))
    assert _rows(daily_sales(reshuffled)) == _rows(daily_sales(raw))


@pytest.mark.parametrize("parts", [1, 5])
def test_location_results_do_not_depend_on_partitioning(spark, parts):
    curated = curation.curate_locations(raw_locations(spark, data_dir("odd")))
    reshuffled = curated.repartition(parts, "record_id")
    assert _rows(latest_snapshot(reshuffled)) == _rows(latest_snapshot(curated))
    assert _rows(version_history(reshuffled)) == _rows(version_history(curated))


def test_histogram_counts_add_up_to_present_values(spark):
    raw = raw_order_sales(spark, data_dir("odd"))
    cols = ["quantity", "unit_price", "discount_amount", "net_amount"]
    totals = {r[0]: r[1] for r in histogram(raw, cols, 10).groupBy("column").agg(F.sum("n")).collect()}
    for c in cols:
        present = raw.where(F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))).count()
        assert totals[c] == present


def test_merged_keys_are_the_union_and_source_rows_win(spark):
    curated = curation.curate_locations(raw_locations(spark, data_dir("odd")))
    target = curation.clean_epoch_rows(curated.where("epoch_id = 1"))[0]
    source = curation.clean_epoch_rows(curated.where("epoch_id = 2"))[0]
    merged = upsert(target, source, "location_id")
    keys = {r[0] for r in merged.select("location_id").collect()}
    assert keys == {r[0] for r in target.select("location_id").union(source.select("location_id")).collect()}
    assert merged.count() == len(keys)
    updated = merged.join(source.select("location_id"), "location_id", "left_semi")
    assert updated.select(*source.columns).exceptAll(source).count() == 0
    again = upsert(merged, source, "location_id")
    assert _rows(again) == _rows(merged)


rows_strategy = st.lists(
    st.tuples(st.integers(0, 6), st.one_of(st.none(), st.integers(-3, 3))), max_size=8, unique_by=lambda r: r[0]
)


@settings(max_examples=20, deadline=None)
@given(target=rows_strategy, source=rows_strategy)
def test_upsert_matches_a_python_merge(spark, target, source):
    t = spark.createDataFrame(target, "id int, v int")
    s = spark.createDataFrame(source, "id int, v int")
    merged = {**dict(target), **dict(source)}
    got = {r["id"]: r["v"] for r in upsert(t, s, "id").collect()}
    assert got == merged
