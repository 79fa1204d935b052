import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featurekit.functions.dates import loose_date, utc_date, utc_month, ymd_date
from featurekit.functions.text import strip_chars
from featurekit.operators.transforms import select_features, strip_columns
from featurekit.sources.io import export_csv, read_csv

STRIP_CASES = [
    ("a/b_c-d", "abcd"),
    ("-_/", ""),
    ("-12", "12"),
    ("en – dash.", "en – dash."),
    ("Store_12/X-Y", "Store12XY"),
    ("  padded  ", "  padded  "),
    (None, None),
]


def test_strip_chars_cases(spark):
    df = spark.createDataFrame([(a,) for a, _ in STRIP_CASES], "s string")
    got = [r[0] for r in df.select(strip_chars("s")).collect()]
    assert got == [b for _, b in STRIP_CASES]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="ab/_-– d", max_size=12), min_size=1, max_size=5))
def test_strip_chars_is_idempotent_and_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    once = df.select(strip_chars("s").alias("s"))
    twice = once.select(strip_chars("s").alias("s"))
    expected = [v.replace("/", "").replace("_", "").replace("-", "") for v in values]
    assert [r[0] for r in once.collect()] == expected
    assert [r[0] for r in twice.collect()] == expected


DATE_CASES = [
    ("2024-03-05T23:59:59", dt.date(2024, 3, 5)),
    ("2024-03-05T23:30:00-08:00", dt.date(2024, 3, 5)),
    ("2024-3-5", dt.date(2024, 3, 5)),
    ("2024", dt.date(2024, 1, 1)),
    ("2024-7", dt.date(2024, 7, 1)),
    ("  2024-03-05 10:11:12.5  ", dt.date(2024, 3, 5)),
    ("2024-02-30", None),
    ("2024-02-31", None),
    ("03/05/2024", None),
    ("not recorded", None),
    ("20240305", None),
    (None, None),
]


def test_loose_date_cases(spark):
    df = spark.createDataFrame([(a,) for a, _ in DATE_CASES], "s string")
    got = [r[0] for r in df.select(loose_date("s")).collect()]
    assert got == [b for _, b in DATE_CASES]


def test_ymd_date_cases(spark):
    cases = [("2021-9-2", dt.date(2021, 9, 2)), (" 2021-09-02 ", dt.date(2021, 9, 2)), ("09/02/2021", None),
             ("2021-9", None), (None, None)]
    df = spark.createDataFrame([(a,) for a, _ in cases], "s string")
    assert [r[0] for r in df.select(ymd_date("s")).collect()] == [b for _, b in cases]


def test_utc_date_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2025-01-31 23:30:00",)], "s string").selectExpr(
        "to_timestamp(s) AS ts"
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = df.select(utc_date("ts"), utc_month("ts")).first()
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        tokyo = df.select(utc_date("ts"), utc_month("ts")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(utc) == tuple(tokyo) == (dt.date(2025, 1, 31), "2025-01")


def test_strip_columns_keeps_order_and_rejects_non_strings(spark):
    df = spark.createDataFrame([("a-b", 1, "c_d")], "x string, n int, y string")
    out = strip_columns(df, ["y", "x"])
    assert out.columns == ["x", "n", "y"] and tuple(out.first()) == ("ab", 1, "cd")
    with pytest.raises(TypeError):
        strip_columns(df, ["n"])


def test_select_features_rejects_bad_mappings(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert select_features(df, [("b", "x"), ("a", "y")]).columns == ["x", "y"]
    with pytest.raises(ValueError):
        select_features(df, [("a", "x"), ("b", "x")])
    with pytest.raises(ValueError):
        select_features(df, [("c", "x")])


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    rows = [
        (1, None, 0.1),
        (2, "", None),
        (3, "  padded  ", 2.5),
        (4, "line\nbreak", -1.0),
        (5, 'has "quotes", and commas', 1e-300),
        (6, "trailing blank ", float("inf")),
    ]
    schema = "id bigint, text string, x double"
    df = spark.createDataFrame(rows, schema)
    path = export_csv(df, str(tmp_path / "csv"))
    back = read_csv(spark, path, schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    first_line = open(next((tmp_path / "csv").glob("part-*.csv"))).readline().strip()
    assert first_line == "id,text,x"
