"""Physical-plan properties: pruning, pushdown, shuffles, and no Python in the hot path."""

import pytest
from pyspark.sql import functions as F

from featurekit.plans import locations as L
from featurekit.plans import models as M
from featurekit.plans import payloads as P
from featurekit.plans import profiles as PR
from featurekit.plans import sales as S
from featurekit.plans import stores as T
from featurekit.plans.sales import raw_order_sales
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scan_schemas(df) -> list[str]:
    text = df._jdf.queryExecution().executedPlan().toString()
    return [line.split("ReadSchema: ")[1] for line in text.splitlines() if "ReadSchema: " in line]


JOBS = [
    L.strip_location_columns, L.derive_processed_date, L.latest_location_snapshot, L.location_version_history,
    L.location_epoch_changes, L.location_code_conflicts, L.location_counts_by_market,
    S.order_line_dedup, S.customer_order_features, S.location_sales_features, S.daily_location_sales,
    S.brand_market_sales_rollup, S.currency_mismatch_lines, S.promo_code_usage, S.payment_method_mix,
    T.store_item_count_features, T.store_location_text_variants, P.validate_payloads_job,
    P.payload_error_summary, M.score_churn_linear, M.evaluate_classification, PR.profile_table_summary,
    PR.profile_column_summary, PR.profile_top_values, PR.profile_histogram, PR.profile_correlations,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_snapshot_joins_read_only_needed_location_columns(spark):
    schemas = _scan_schemas(S.currency_mismatch_lines(spark, data_dir("sf0.001")))
    loc = [s for s in schemas if "record_id" in s][0]
    assert "location_name" not in loc and "gdp_processed_timestamp" not in loc


def test_counted_lines_read_only_needed_columns(spark):
    schemas = _scan_schemas(S.daily_location_sales(spark, data_dir("sf0.001")))
    assert schemas and all("sku" not in s and "promo_codes" not in s and "payment" not in s for s in schemas)


def test_load_mark_reaches_the_scan(spark):
    raw = raw_order_sales(spark, data_dir("sf0.001"))
    df = raw.where(F.col("loaded_at") > F.timestamp_micros(F.lit(1_700_000_000_000_000)))
    plan = df._jdf.queryExecution().executedPlan().toString()
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and "loaded_at" in pushed[0]


def test_top_values_limit_before_shuffle(spark):
    plan = _plan(PR.profile_top_values(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_version_selection_combines_on_mappers(spark):
    plan = _plan(S.order_line_dedup(spark, data_dir("sf0.001")))
    # A partial aggregation below the exchange and the final one above it.
    assert plan.count("Aggregate") >= 2
