import pytest

from featurekit.plans import locations as L
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql

CASES = [
    (L.read_locations_path, L.READ_LOCATIONS_SQL),
    (L.strip_location_chars, L.STRIP_LOCATION_CHARS_SQL),
    (L.strip_location_columns, L.STRIP_LOCATION_COLUMNS_SQL),
    (L.derive_processed_date, L.DERIVE_PROCESSED_DATE_SQL),
    (L.select_location_features, L.SELECT_LOCATION_FEATURES_SQL),
    (L.count_distinct_locations, L.COUNT_DISTINCT_LOCATIONS_SQL),
    (L.preview_locations, L.PREVIEW_LOCATIONS_SQL),
    (L.location_key_violations, L.LOCATION_KEY_VIOLATIONS_SQL),
    (L.latest_location_snapshot, L.LATEST_LOCATION_SNAPSHOT_SQL),
    (L.location_version_history, L.LOCATION_VERSION_HISTORY_SQL),
    (L.location_epoch_changes, L.LOCATION_EPOCH_CHANGES_SQL),
    (L.location_code_conflicts, L.LOCATION_CODE_CONFLICTS_SQL),
    (L.location_counts_by_market, L.LOCATION_COUNTS_BY_MARKET_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_location_job_matches_oracle(spark, scale, job, sql):
    base = data_dir(scale)
    assert_matches_sql(job(spark, base), base, sql)


def test_approx_count_distinct_within_tolerance(spark):
    base = data_dir("sf0.01")
    exact = L.count_distinct_locations(spark, base).first()[0]
    approx = L.approx_count_distinct_locations(spark, base).first()[0]
    assert abs(approx - exact) <= max(0.05 * exact, 2)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feature_freshness_matches_oracle(spark, scale):
    base = data_dir(scale)
    assert_matches_sql(L.location_feature_freshness(spark, base), base, L.LOCATION_FEATURE_FRESHNESS_SQL)
