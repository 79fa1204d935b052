import pytest

from featurekit.plans import sales as S
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql, duck

CASES = [
    (S.order_line_dedup, S.ORDER_LINE_DEDUP_SQL),
    (S.customer_order_features, S.CUSTOMER_ORDER_FEATURES_SQL),
    (S.location_sales_features, S.LOCATION_SALES_FEATURES_SQL),
    (S.daily_location_sales, S.DAILY_LOCATION_SALES_SQL),
    (S.brand_market_sales_rollup, S.BRAND_MARKET_SALES_ROLLUP_SQL),
    (S.channel_monthly_sales, S.CHANNEL_MONTHLY_SALES_SQL),
    (S.top_locations_by_net_sales, S.TOP_LOCATIONS_BY_NET_SALES_SQL),
    (S.orphan_order_locations, S.ORPHAN_ORDER_LOCATIONS_SQL),
    (S.late_order_lines, S.LATE_ORDER_LINES_SQL),
    (S.returns_rate_by_location, S.RETURNS_RATE_BY_LOCATION_SQL),
    (S.promo_code_usage, S.PROMO_CODE_USAGE_SQL),
    (S.payment_method_mix, S.PAYMENT_METHOD_MIX_SQL),
    (S.currency_mismatch_lines, S.CURRENCY_MISMATCH_LINES_SQL),
    (S.order_line_corrections, S.ORDER_LINE_CORRECTIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_sales_job_matches_oracle(spark, scale, job, sql):
    base = data_dir(scale)
    assert_matches_sql(job(spark, base), base, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_customers_within_tolerance(spark, scale):
    base = data_dir(scale)
    got = {r[0]: r[1] for r in S.approx_distinct_customers_by_location(spark, base).collect()}
    exact = {r[0]: r[3] for r in S.location_sales_features(spark, base).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(0.05 * n, 2), (k, got[k], n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_net_quantiles_rank_tolerance(spark, scale):
    base = data_dir(scale)
    con = duck(base)
    values = {}
    for loc, v in con.sql(
        f"SELECT location_id, net_amount FROM ({S.COUNTED_LINES_SQL}) WHERE net_amount IS NOT NULL"
    ).fetchall():
        values.setdefault(loc, []).append(v)
    rows = S.approx_net_amount_quantiles(spark, base).collect()
    assert len(rows) == len(values)
    for loc, n, med, p90 in rows:
        xs = sorted(values[loc])
        assert n == len(xs)
        for q, p in ((med, 0.5), (p90, 0.9)):
            target = -(-p * n // 1)
            ranks = [i + 1 for i, x in enumerate(xs) if x == q]
            assert ranks, (loc, q)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1, (loc, p, q)


def test_lines_are_dealt_out_before_they_are_aggregated(sf001, spark):
    """No aggregate runs on a whole input split, where its memory would follow the size of the files."""
    from featurekit.plans import profiles

    for job in (S.order_line_dedup, S.approx_distinct_customers_by_location, profiles.profile_table_summary):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        below = plan[plan.rindex("Exchange") :]
        assert "FileScan" in below and "Aggregate" not in below
