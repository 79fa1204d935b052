"""Jobs over the raw location master and the market lookup.

Every job here is a function of ``(spark, base_dir)`` that reads the raw tables
below ``base_dir`` and returns a lazy DataFrame, plus the DataFrame-level
operator it is built from. SQL constants beside them state the same results
for DuckDB over the raw tables, registered as views under their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurekit.functions.text import strip_chars
from featurekit.operators.aggregates import approx_distinct, count_distinct
from featurekit.operators.dedup import latest_by_key, row_multiplicity
from featurekit.operators.lookup import broadcast_if_small
from featurekit.operators.transforms import derive_date, preview, select_features, strip_columns, total_order
from featurekit.plans.curation import (
    CLEANED_COLUMNS,
    LOCATION_FEATURES,
    PROCESSED_DATE,
    PROCESSED_TEXT,
    curate_locations,
)
from featurekit.sources.io import read_path
from featurekit.sources.tables import LOCATIONS_SCHEMA, MARKETS_SCHEMA, read_named, table_path

# Attributes whose change starts a new version of a location.
TRACKED_ATTRIBUTES = [
    "location_name",
    "brand_code",
    "market_code",
    "enterprise_channel_code",
    "merchandise_channel_code",
    "enterprise_market_number",
    "merchandise_channel_number",
]


def raw_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_named(spark, base_dir, "locations", LOCATIONS_SCHEMA)


def markets(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_named(spark, base_dir, "markets", MARKETS_SCHEMA)


def curated_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    return curate_locations(raw_locations(spark, base_dir))


# ---------------------------------------------------------------- operators


def latest_snapshot(curated: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each non-null location's row from its latest epoch.

    Within an epoch the row with the greatest record_id is chosen, so the pick
    is the greatest (epoch_id, record_id) pair: one aggregation by location_id.
    With ``columns``, only those attributes are carried through the
    aggregation, so the scan reads nothing else.
    """
    if columns is not None:
        keep = ["location_id", "epoch_id", "record_id", *[c for c in columns if c not in ("location_id", "epoch_id", "record_id")]]
        curated = curated.select(*keep)
    return latest_by_key(
        curated.where(F.col("location_id").isNotNull()),
        ["location_id"],
        F.struct("epoch_id", "record_id"),
    )


def chosen_epoch_rows(curated: DataFrame) -> DataFrame:
    """Per (location_id, epoch_id), non-null key: the tracked attributes of the
    row with the greatest record_id."""
    return (
        curated.where(F.col("location_id").isNotNull())
        .groupBy("location_id", "epoch_id")
        .agg(F.max_by(F.struct(*TRACKED_ATTRIBUTES), F.col("record_id")).alias("attrs"))
    )


def _with_previous(chosen: DataFrame) -> DataFrame:
    # After the aggregation a location has at most one row per epoch, so each
    # window partition is bounded by the number of epochs.
    w = Window.partitionBy("location_id").orderBy("epoch_id")
    return chosen.withColumn("prev_attrs", F.lag("attrs").over(w)).withColumn(
        "has_prev", F.lag("epoch_id").over(w).isNotNull()
    )


def version_history(curated: DataFrame) -> DataFrame:
    """Slowly changing history: one row per location and attribute version."""
    starts = _with_previous(chosen_epoch_rows(curated)).where(
        ~F.col("has_prev") | (F.col("attrs") != F.col("prev_attrs"))
    )
    w = Window.partitionBy("location_id").orderBy("epoch_id")
    return starts.select(
        "location_id",
        F.col("epoch_id").alias("valid_from_epoch"),
        (F.lead("epoch_id").over(w) - 1).alias("valid_to_epoch"),
        *[F.col("attrs")[c].alias(c) for c in TRACKED_ATTRIBUTES],
    )


def epoch_changes(curated: DataFrame) -> DataFrame:
    """Per epoch: locations that are new, changed or unchanged."""
    flagged = _with_previous(chosen_epoch_rows(curated))
    counts = flagged.groupBy("epoch_id").agg(
        F.count_if(~F.col("has_prev")).alias("new_locations"),
        F.count_if(F.col("has_prev") & (F.col("attrs") != F.col("prev_attrs"))).alias("changed_locations"),
        F.count_if(F.col("has_prev") & (F.col("attrs") == F.col("prev_attrs"))).alias("unchanged_locations"),
    )
    epochs = curated.select("epoch_id").distinct()
    return epochs.join(counts, "epoch_id", "left").select(
        "epoch_id",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ["new_locations", "changed_locations", "unchanged_locations"]
        ],
    )


def key_violations_by_epoch(curated: DataFrame) -> DataFrame:
    """Per epoch, location keys that are null or repeated, with row counts.

    Distinct rows are counted first with their multiplicity, so both counts
    come from one further aggregation and no distinct aggregate is needed.
    """
    return (
        row_multiplicity(curated, "n_copies")
        .groupBy("epoch_id", "location_id")
        .agg(
            F.sum("n_copies").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct_rows"),
        )
        .where(F.col("location_id").isNull() | (F.col("n_rows") > 1))
    )


def market_code_conflicts(raw: DataFrame, market_lookup: DataFrame) -> DataFrame:
    """Raw records whose market number or code disagrees with the lookup."""
    records = raw.select(
        "record_id", "epoch_id", "location_id", "enterprise_market_number", "enterprise_market_code"
    ).dropDuplicates(["record_id"])
    lookup = broadcast_if_small(
        market_lookup.select(
            F.col("market_number").alias("enterprise_market_number"),
            F.col("market_code").alias("__code"),
            F.lit(True).alias("__known"),
        )
    )
    problem = (
        F.when(F.col("__known").isNull(), F.lit("unknown_market"))
        .when(F.col("enterprise_market_code").isNull(), F.lit("missing_code"))
        .when(F.trim("enterprise_market_code") != F.trim("__code"), F.lit("code_mismatch"))
    )
    return (
        records.join(lookup, "enterprise_market_number", "left")
        .withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select(
            "record_id", "epoch_id", "location_id", "enterprise_market_number", "enterprise_market_code", "problem"
        )
    )


def counts_by_market(snapshot: DataFrame, market_lookup: DataFrame) -> DataFrame:
    """Current locations per market number and channel, with the market name."""
    counts = snapshot.groupBy("enterprise_market_number", "enterprise_channel_code").agg(
        F.count(F.lit(1)).alias("n_locations")
    )
    names = broadcast_if_small(
        market_lookup.select(F.col("market_number").alias("enterprise_market_number"), "market_name")
    )
    return counts.join(names, "enterprise_market_number", "left").select(
        F.col("enterprise_market_number").alias("market_number"),
        "market_name",
        "enterprise_channel_code",
        "n_locations",
    )


# --------------------------------------------------------------------- jobs


def read_locations_path(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole raw location table, read from its path in its format."""
    return read_path(spark, table_path(base_dir, "locations"), "parquet")


def strip_location_chars(spark: SparkSession, base_dir: str) -> DataFrame:
    """record_id and location_name with '/', '_' and '-' deleted."""
    raw = raw_locations(spark, base_dir)
    return raw.select("record_id", strip_chars("location_name").alias("location_name"))


def strip_location_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """All raw columns, with the two text columns cleaned in place."""
    return strip_columns(raw_locations(spark, base_dir), CLEANED_COLUMNS)


def derive_processed_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """All raw columns plus the calendar date of the processing-time text."""
    return derive_date(raw_locations(spark, base_dir), PROCESSED_TEXT, PROCESSED_DATE)


def select_location_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 17 curated columns over rows with the derived date but no cleaning."""
    return select_features(derive_processed_date(spark, base_dir), LOCATION_FEATURES)


def count_distinct_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact number of distinct non-null location ids."""
    return count_distinct(raw_locations(spark, base_dir), "location_id", "n_locations")


def approx_count_distinct_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct location ids."""
    return approx_distinct(raw_locations(spark, base_dir), "location_id", "n_locations")


def preview_locations(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """First ``n`` curated rows by record_id, then every other column."""
    curated = curated_locations(spark, base_dir)
    return preview(curated, n, total_order(curated, ["record_id"]))


def location_key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return key_violations_by_epoch(curated_locations(spark, base_dir))


def latest_location_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_snapshot(curated_locations(spark, base_dir))


def location_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return version_history(curated_locations(spark, base_dir))


def location_epoch_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return epoch_changes(curated_locations(spark, base_dir))


def location_code_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return market_code_conflicts(raw_locations(spark, base_dir), markets(spark, base_dir))


def location_counts_by_market(spark: SparkSession, base_dir: str) -> DataFrame:
    snapshot = latest_snapshot(
        curated_locations(spark, base_dir), ["enterprise_market_number", "enterprise_channel_code"]
    )
    return counts_by_market(snapshot, markets(spark, base_dir))


# ------------------------------------------------------------- DuckDB oracles
# The same results stated in DuckDB SQL over the raw tables as views.

_LOOSE = r"^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*)?$"
_TS = "trim(gdp_processed_timestamp)"
PROCESSED_DATE_SQL = (
    f"CAST(CASE WHEN regexp_matches({_TS}, '{_LOOSE}') THEN try_strptime(concat_ws('-', "
    f"regexp_extract({_TS}, '{_LOOSE}', 1), "
    f"coalesce(nullif(regexp_extract({_TS}, '{_LOOSE}', 2), ''), '1'), "
    f"coalesce(nullif(regexp_extract({_TS}, '{_LOOSE}', 3), ''), '1')), '%Y-%m-%d') END AS DATE)"
)

_KEPT_TAIL = (
    "enterprise_channel_code, merchandise_channel_code, enterprise_brand_number, "
    "enterprise_market_number, enterprise_channel_number, merchandise_channel_number, "
    "enterprise_brand_description"
)

CURATED_LOCATIONS_SQL = f"""
SELECT {PROCESSED_DATE_SQL} AS processed_timestamp,
       translate(gdp_last_processed_by, '/_-', '') AS last_processed_by,
       epoch_id, location_id, record_id, location_number,
       translate(location_name, '/_-', '') AS location_name,
       source_brand_description AS brand_description, enterprise_brand_code AS brand_code,
       enterprise_market_code AS market_code, {_KEPT_TAIL}
FROM locations"""

READ_LOCATIONS_SQL = "SELECT * FROM locations"

STRIP_LOCATION_CHARS_SQL = (
    "SELECT record_id, translate(location_name, '/_-', '') AS location_name FROM locations"
)

STRIP_LOCATION_COLUMNS_SQL = (
    "SELECT * REPLACE (translate(location_name, '/_-', '') AS location_name, "
    "translate(gdp_last_processed_by, '/_-', '') AS gdp_last_processed_by) FROM locations"
)

DERIVE_PROCESSED_DATE_SQL = f"SELECT *, {PROCESSED_DATE_SQL} AS gdp_processed_new_times FROM locations"

SELECT_LOCATION_FEATURES_SQL = f"""
SELECT {PROCESSED_DATE_SQL} AS processed_timestamp, gdp_last_processed_by AS last_processed_by,
       epoch_id, location_id, record_id, location_number, location_name,
       source_brand_description AS brand_description, enterprise_brand_code AS brand_code,
       enterprise_market_code AS market_code, {_KEPT_TAIL}
FROM locations"""

COUNT_DISTINCT_LOCATIONS_SQL = "SELECT count(DISTINCT location_id) AS n_locations FROM locations"

PREVIEW_LOCATIONS_SQL = f"""
WITH curated AS ({CURATED_LOCATIONS_SQL})
SELECT * FROM curated
ORDER BY record_id, processed_timestamp NULLS FIRST, last_processed_by NULLS FIRST,
         epoch_id NULLS FIRST, location_id NULLS FIRST, location_number NULLS FIRST,
         location_name NULLS FIRST, brand_description NULLS FIRST, brand_code NULLS FIRST,
         market_code NULLS FIRST, enterprise_channel_code NULLS FIRST,
         merchandise_channel_code NULLS FIRST, enterprise_brand_number NULLS FIRST,
         enterprise_market_number NULLS FIRST, enterprise_channel_number NULLS FIRST,
         merchandise_channel_number NULLS FIRST, enterprise_brand_description NULLS FIRST
LIMIT 20"""

LOCATION_KEY_VIOLATIONS_SQL = f"""
WITH curated AS ({CURATED_LOCATIONS_SQL}),
copies AS (SELECT *, count(*) AS n_copies FROM curated GROUP BY ALL)
SELECT epoch_id, location_id, CAST(sum(n_copies) AS BIGINT) AS n_rows, count(*) AS n_distinct_rows
FROM copies GROUP BY epoch_id, location_id
HAVING location_id IS NULL OR sum(n_copies) > 1"""

LATEST_LOCATION_SNAPSHOT_SQL = f"""
WITH curated AS ({CURATED_LOCATIONS_SQL})
SELECT * FROM curated WHERE location_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY epoch_id DESC, record_id DESC) = 1"""

_TRACKED = ", ".join(TRACKED_ATTRIBUTES)
_CHANGED = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in TRACKED_ATTRIBUTES)

_FLAGGED_SQL = f"""
WITH curated AS ({CURATED_LOCATIONS_SQL}),
chosen AS (
  SELECT location_id, epoch_id, {_TRACKED} FROM curated WHERE location_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY location_id, epoch_id ORDER BY record_id DESC) = 1),
flagged AS (
  SELECT *, lag(epoch_id) OVER w IS NULL AS is_new, ({_CHANGED}) AS is_changed
  FROM chosen WINDOW w AS (PARTITION BY location_id ORDER BY epoch_id))"""

LOCATION_VERSION_HISTORY_SQL = f"""{_FLAGGED_SQL},
starts AS (SELECT * FROM flagged WHERE is_new OR is_changed)
SELECT location_id, epoch_id AS valid_from_epoch,
       lead(epoch_id) OVER (PARTITION BY location_id ORDER BY epoch_id) - 1 AS valid_to_epoch,
       {_TRACKED}
FROM starts"""

LOCATION_EPOCH_CHANGES_SQL = f"""{_FLAGGED_SQL}
SELECT e.epoch_id,
       count(f.location_id) FILTER (WHERE f.is_new) AS new_locations,
       count(f.location_id) FILTER (WHERE NOT f.is_new AND f.is_changed) AS changed_locations,
       count(f.location_id) FILTER (WHERE NOT f.is_new AND NOT f.is_changed) AS unchanged_locations
FROM (SELECT DISTINCT epoch_id FROM curated) e LEFT JOIN flagged f USING (epoch_id)
GROUP BY e.epoch_id"""

LOCATION_CODE_CONFLICTS_SQL = """
WITH r AS (SELECT DISTINCT record_id, epoch_id, location_id, enterprise_market_number,
                           enterprise_market_code FROM locations),
t AS (
  SELECT r.*, CASE WHEN m.market_number IS NULL THEN 'unknown_market'
                   WHEN r.enterprise_market_code IS NULL THEN 'missing_code'
                   WHEN trim(r.enterprise_market_code) <> trim(m.market_code) THEN 'code_mismatch'
              END AS problem
  FROM r LEFT JOIN markets m ON r.enterprise_market_number = m.market_number)
SELECT * FROM t WHERE problem IS NOT NULL"""

LOCATION_COUNTS_BY_MARKET_SQL = f"""
WITH snapshot AS ({LATEST_LOCATION_SNAPSHOT_SQL})
SELECT s.enterprise_market_number AS market_number, m.market_name, s.enterprise_channel_code,
       count(*) AS n_locations
FROM snapshot s LEFT JOIN markets m ON s.enterprise_market_number = m.market_number
GROUP BY ALL"""


# ------------------------------------------------------------ freshness job


def feature_freshness(curated: DataFrame) -> DataFrame:
    """How far each location's current row lags behind the newest delivery.

    For every location of the latest snapshot: the epoch and processing date
    of its current row, the newest epoch delivered for any location, and how
    many epochs and days its row lags behind that. A location whose master
    record stopped being re-sent shows up with a growing lag.
    """
    newest = curated.agg(F.max("epoch_id").alias("e"), F.max("processed_timestamp").alias("d")).first()
    snapshot = latest_snapshot(curated, ["processed_timestamp"])
    return snapshot.select(
        "location_id",
        "epoch_id",
        "processed_timestamp",
        F.lit(newest["e"]).cast("bigint").alias("newest_epoch"),
        (F.lit(newest["e"]) - F.col("epoch_id")).cast("bigint").alias("epochs_behind"),
        F.datediff(F.lit(newest["d"]).cast("date"), F.col("processed_timestamp")).alias("days_behind"),
    )


def location_feature_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    return feature_freshness(curated_locations(spark, base_dir))


LOCATION_FEATURE_FRESHNESS_SQL = f"""
WITH curated AS ({CURATED_LOCATIONS_SQL}),
newest AS (SELECT max(epoch_id) AS e, max(processed_timestamp) AS d FROM curated),
snapshot AS ({LATEST_LOCATION_SNAPSHOT_SQL})
SELECT s.location_id, s.epoch_id, s.processed_timestamp, n.e AS newest_epoch,
       n.e - s.epoch_id AS epochs_behind, CAST(n.d - s.processed_timestamp AS INTEGER) AS days_behind
FROM snapshot s, newest n"""
