"""Streaming jobs over inputs split into several files, with stops and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from featurekit.plans import features as FT
from featurekit.plans import payloads as P
from featurekit.plans import publish as PB
from featurekit.plans import sales as S
from featurekit.plans import stores as T
from featurekit.streaming import locations as SL
from featurekit.streaming import payloads as SP
from featurekit.streaming import sales as SS
from featurekit.streaming import stores as ST
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql


def _split(spark, table, order_col, parts, folder):
    """Write ``table`` of the odd tables as ``parts`` files in arrival order."""
    df = spark.read.parquet(os.path.join(data_dir("odd"), f"{table}.parquet"))
    bounds = df.select(F.percentile_approx(order_col, [i / parts for i in range(1, parts)], 1000)).first()[0]
    edges = [None, *bounds, None]
    paths = []
    for i in range(parts):
        piece = df
        if edges[i] is not None:
            piece = piece.where(F.col(order_col) > edges[i])
        if edges[i + 1] is not None:
            piece = piece.where(F.col(order_col) <= edges[i + 1])
        path = os.path.join(folder, f"staging-{i}")
        piece.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _arrive(paths, inbox, upto):
    """Move the first ``upto`` staged files into the stream's input folder."""
    os.makedirs(inbox, exist_ok=True)
    for i, path in enumerate(paths[:upto]):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                target = os.path.join(inbox, f"part-{i:03d}.parquet")
                if not os.path.exists(target):
                    os.link(os.path.join(path, name), target)


def test_location_ingest_stream_survives_restart(spark, tmp_path):
    paths = _split(spark, "locations", "epoch_id", 3, str(tmp_path))
    inbox, sink, ck = str(tmp_path / "in"), str(tmp_path / "sink"), str(tmp_path / "ck")
    _arrive(paths, inbox, 1)
    SL.ingest_location_stream(spark, inbox, sink, ck, max_files_per_trigger=1)
    _arrive(paths, inbox, 3)
    out = SL.ingest_location_stream(spark, inbox, sink, ck, max_files_per_trigger=1)
    assert_matches_sql(out, data_dir("odd"), PB.CURATED_ROWS_SQL)


def test_location_upsert_stream_applies_each_epoch_once(spark, tmp_path):
    paths = _split(spark, "locations", "epoch_id", 4, str(tmp_path))
    inbox, folder, ck = str(tmp_path / "in"), str(tmp_path / "work"), str(tmp_path / "ck")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS fk_stream_test LOCATION '{tmp_path}/wh'")
    _arrive(paths, inbox, 2)
    SL.upsert_location_stream(spark, inbox, "fk_stream_test.locs", folder, ck, max_files_per_trigger=1)
    _arrive(paths, inbox, 4)
    out = SL.upsert_location_stream(spark, inbox, "fk_stream_test.locs", folder, ck, max_files_per_trigger=1)
    assert_matches_sql(out, data_dir("odd"), FT.REFRESH_LOCATION_FEATURES_SQL)


def test_daily_totals_stream_folds_corrections(spark, tmp_path):
    paths = _split(spark, "order_sales", "loaded_at", 4, str(tmp_path))
    inbox, folder, ck = str(tmp_path / "in"), str(tmp_path / "work"), str(tmp_path / "ck")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS fk_daily_test LOCATION '{tmp_path}/wh'")
    _arrive(paths, inbox, 2)
    SS.maintain_daily_totals(spark, inbox, "fk_daily_test", folder, ck, max_files_per_trigger=1)
    _arrive(paths, inbox, 4)
    out = SS.maintain_daily_totals(spark, inbox, "fk_daily_test", folder, ck, max_files_per_trigger=1)
    assert_matches_sql(out, data_dir("odd"), S.DAILY_LOCATION_SALES_SQL)


def test_payload_stream_routes_every_row_once(spark, tmp_path):
    paths = _split(spark, "feature_payloads", "received_at", 3, str(tmp_path))
    inbox, folder, ck = str(tmp_path / "in"), str(tmp_path / "work"), str(tmp_path / "ck")
    _arrive(paths, inbox, 1)
    SP.validate_payload_stream(spark, inbox, folder, ck, max_files_per_trigger=1)
    _arrive(paths, inbox, 3)
    valid, quarantine = SP.validate_payload_stream(spark, inbox, folder, ck, max_files_per_trigger=1)
    assert valid.where("NOT is_valid").count() == 0
    assert quarantine.where("is_valid").count() == 0
    assert_matches_sql(valid.unionByName(quarantine), data_dir("odd"), P.VALIDATE_PAYLOADS_SQL)


def test_store_totals_stream_survives_restart(spark, tmp_path):
    paths = _split(spark, "store_item_counts", "StoreID", 3, str(tmp_path))
    inbox, folder, ck = str(tmp_path / "in"), str(tmp_path / "work"), str(tmp_path / "ck")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS fk_totals_test LOCATION '{tmp_path}/wh'")
    _arrive(paths, inbox, 2)
    ST.store_totals_stream(spark, inbox, "fk_totals_test.totals", folder, ck, max_files_per_trigger=1)
    _arrive(paths, inbox, 3)
    out = ST.store_totals_stream(spark, inbox, "fk_totals_test.totals", folder, ck, max_files_per_trigger=1)
    assert_matches_sql(out, data_dir("odd"), T.STORE_ITEM_TOTALS_SQL)


def test_hourly_stream_drops_lines_behind_the_watermark(spark, tmp_path):
    # Made-up order lines: the third arrives after the watermark passed its hour. The second is
    # corrected by the fourth, and the fifth is cancelled.
    rows = [
        (1, 1, None, 7, "SKU-1", "2025-01-01 10:05:00", "2025-01-01", "2025-01-01 10:06:00", 1, 5.0, None, 5.0,
         "EUR", "STORE", "COMPLETED", [], None),
        (2, 1, None, 7, "SKU-1", "2025-01-03 10:05:00", "2025-01-03", "2025-01-03 10:06:00", 2, 5.0, None, 10.0,
         "EUR", "STORE", "COMPLETED", [], None),
        (3, 1, None, 7, "SKU-1", "2025-01-01 10:30:00", "2025-01-01", "2025-01-04 09:00:00", 1, 5.0, None, 5.0,
         "EUR", "STORE", "COMPLETED", [], None),
        (2, 1, None, 7, "SKU-1", "2025-01-03 10:05:00", "2025-01-03", "2025-01-04 10:06:00", 3, 5.0, None, 15.0,
         "EUR", "STORE", "COMPLETED", [], None),
        (5, 1, None, 7, "SKU-1", "2025-01-03 10:07:00", "2025-01-03", "2025-01-03 10:08:00", 4, 5.0, None, 20.0,
         "EUR", "STORE", "CANCELLED", [], None),
    ]
    from featurekit.sources.tables import ORDER_SALES_SCHEMA

    df = spark.createDataFrame(rows, ORDER_SALES_SCHEMA.replace("timestamp", "string"))
    df = df.withColumn("order_ts", F.to_timestamp("order_ts")).withColumn("loaded_at", F.to_timestamp("loaded_at"))
    inbox = str(tmp_path / "in")
    for i, row in enumerate(rows):
        spark.createDataFrame([row], ORDER_SALES_SCHEMA.replace("timestamp", "string")).select(
            *[F.to_timestamp(c).alias(c) if c in ("order_ts", "loaded_at") else c for c in df.columns]
        ).coalesce(1).write.parquet(str(tmp_path / f"s{i}"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS fk_hourly_test LOCATION '{tmp_path}/wh'")
    staged = [str(tmp_path / f"s{i}") for i in range(5)]
    for upto in (1, 2, 3, 5):
        _arrive(staged, inbox, upto)
        out = SS.hourly_sales_stream(
            spark, inbox, "fk_hourly_test.hourly", str(tmp_path / "work"), str(tmp_path / "ck"),
            watermark="1 hour", max_files_per_trigger=1,
        )
    got = {(str(r["window_start"]), r["n_lines"], r["units"]) for r in out.collect()}
    assert got == {("2025-01-01 10:00:00", 1, 1), ("2025-01-03 10:00:00", 1, 3)}


def test_location_upsert_stream_takes_mixed_epochs_in_any_order(spark, tmp_path):
    paths = _split(spark, "locations", "location_number", 3, str(tmp_path))[::-1]
    inbox, folder, ck = str(tmp_path / "in"), str(tmp_path / "work"), str(tmp_path / "ck")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS fk_mixed_test LOCATION '{tmp_path}/wh'")
    assert spark.read.parquet(paths[0]).select("epoch_id").distinct().count() > 1
    for arrived in (1, 3, 3):
        _arrive(paths, inbox, arrived)
        out = SL.upsert_location_stream(spark, inbox, "fk_mixed_test.locs", folder, ck, max_files_per_trigger=1)
    assert_matches_sql(out, data_dir("odd"), FT.REFRESH_LOCATION_FEATURES_SQL)
    reasons = spark.read.parquet(os.path.join(folder, "quarantine")).select("reason").distinct().collect()
    assert {r[0] for r in reasons} == {"null_key", "repeated_key"}


def test_a_later_repeat_takes_a_location_back(spark, tmp_path):
    """A second, different row for the newest epoch makes the one before it count again."""
    raw = spark.read.parquet(os.path.join(data_dir("odd"), "locations.parquet"))
    one = raw.where("location_id is not null and epoch_id = 1").dropDuplicates(["location_id"]).limit(1).cache()
    again = one.withColumn("epoch_id", F.lit(2).cast("long"))
    other = again.withColumn("record_id", F.lit("r-other"))
    paths = []
    for i, rows in enumerate((one.union(again), other)):
        paths.append(str(tmp_path / f"staging-{i}"))
        rows.coalesce(1).write.parquet(paths[-1])
    inbox, folder, ck = str(tmp_path / "in"), str(tmp_path / "work"), str(tmp_path / "ck")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS fk_back_test LOCATION '{tmp_path}/wh'")
    epochs = []
    for arrived in (1, 2):
        _arrive(paths, inbox, arrived)
        out = SL.upsert_location_stream(spark, inbox, "fk_back_test.locs", folder, ck)
        epochs.append([r["epoch_id"] for r in out.collect()])
    assert epochs == [[2], [1]]


def test_daily_totals_stream_with_daily_partitions(spark, tmp_path):
    paths = _split(spark, "order_sales", "loaded_at", 2, str(tmp_path))
    inbox, folder, ck = str(tmp_path / "in"), str(tmp_path / "work"), str(tmp_path / "ck")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS fk_daily_grain LOCATION '{tmp_path}/wh'")
    _arrive(paths, inbox, 2)
    out = SS.maintain_daily_totals(spark, inbox, "fk_daily_grain", folder, ck, max_files_per_trigger=1, grain="day")
    assert_matches_sql(out, data_dir("odd"), S.DAILY_LOCATION_SALES_SQL)


def test_hourly_stream_in_one_batch_counts_current_lines(spark):
    from tests.oracle import duck

    base = data_dir("odd")
    got = {
        (r["window_start"], r["location_id"]): (r["n_lines"], r["units"])
        for r in SS.stream_order_sales_hourly_watermarked(spark, base).collect()
    }
    rows = duck(base).sql(
        "SELECT timezone('UTC', date_trunc('hour', order_ts)) AS h, location_id, count(*), sum(quantity) FROM ("
        "SELECT order_ts, location_id, quantity, order_status FROM order_sales QUALIFY row_number() OVER "
        "(PARTITION BY order_id, line_number, date_trunc('hour', order_ts) ORDER BY loaded_at DESC) = 1) "
        "WHERE upper(trim(order_status)) IN ('COMPLETED', 'RETURNED') GROUP BY ALL"
    ).fetchall()
    expected = {(h, loc): (n, units) for h, loc, n, units in rows}
    assert got == expected


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (SL.stream_locations_ingest, "locations", PB.CURATED_ROWS_SQL),
        (SL.stream_location_feature_upsert, "locations", FT.REFRESH_LOCATION_FEATURES_SQL),
        (SP.stream_payload_validation, "feature_payloads", P.VALIDATE_PAYLOADS_SQL),
        (SS.stream_order_sales_daily_totals, "order_sales", S.DAILY_LOCATION_SALES_SQL),
        (ST.stream_store_item_totals, "store_item_counts", T.STORE_ITEM_TOTALS_SQL),
    ],
)
def test_streams_read_tables_stored_as_folders(spark, tmp_path, job, table, sql):
    rows = spark.read.parquet(os.path.join(data_dir("odd"), f"{table}.parquet"))
    rows.repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert_matches_sql(job(spark, str(tmp_path)), data_dir("odd"), sql)
