import pytest

from featurekit.plans import stores as T
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql

CASES = [
    (T.store_item_totals, T.STORE_ITEM_TOTALS_SQL),
    (T.store_item_count_features, T.STORE_ITEM_COUNT_FEATURES_SQL),
    (T.store_daily_item_totals, T.STORE_DAILY_ITEM_TOTALS_SQL),
    (T.store_location_text_variants, T.STORE_LOCATION_TEXT_VARIANTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_store_job_matches_oracle(spark, scale, job, sql):
    base = data_dir(scale)
    assert_matches_sql(job(spark, base), base, sql)


def test_item_totals_take_locations_as_typed(spark):
    rows = [
        (31, "Porto", "2024-03-02", 12),
        (32, "Porto", "2024-03-03", 7),
        (31, "Porto", "03/04/2024", -2),
        (44, "Graz", "2024-03-02", 40),
        (45, "Graz", None, None),
        (46, "GRAZ ", "2024-3-2", 1),
        (47, None, None, None),
    ]
    df = spark.createDataFrame(rows, "StoreID int, Location string, Date string, ItemCount int")
    out = T.item_totals(df)
    assert out.dtypes == [("Location", "string"), ("TotalItemCount", "bigint")]
    got = {r[0]: r[1] for r in out.collect()}
    assert got == {"Porto": 17, "Graz": 40, "GRAZ ": 1, None: None}
