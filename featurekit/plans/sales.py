"""Jobs over the customer order lines.

Order lines arrive more than once: exact re-deliveries, and corrections that
re-send a line with a later ``loaded_at``. Every job starts from the *current*
lines (per ``(order_id, line_number)`` the row with the latest ``loaded_at``)
and most use only the *counted* ones (status COMPLETED or RETURNED, read
trimmed and upper-cased). The status filter must follow version selection: a
line whose latest version was cancelled must not fall back to an older one.

Version selection is one aggregation with ``max_by`` over the columns a job
needs, so the scan reads only those columns. Rows are dealt by line first: a line
has few versions, so combining them before the shuffle would sort whole input
splits and save next to nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurekit.functions.dates import utc_date, utc_month
from featurekit.functions.text import trim_upper
from featurekit.operators.aggregates import entity_features
from featurekit.operators.dedup import latest_by_key
from featurekit.operators.lookup import broadcast_if_small
from featurekit.plans.locations import curated_locations, latest_snapshot, markets, raw_locations
from featurekit.sources.tables import ORDER_SALES_SCHEMA, read_named

LINE_KEY = ["order_id", "line_number"]
COUNTED_STATUSES = ["COMPLETED", "RETURNED"]
_HOUR_MICROS = 3_600_000_000
# Location mappings (location_id and one value) up to this many rows are broadcast.
MAPPING_BROADCAST_ROWS = 2_000_000
# Tasks that share the sketches of all locations. Each takes about a second to prepare.
SKETCH_PARTITIONS = 32


def raw_order_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_named(spark, base_dir, "order_sales", ORDER_SALES_SCHEMA)


def current_lines(
    raw: DataFrame, columns: list[str] | None = None, version_count: str | None = None, tasks: int | None = None
) -> DataFrame:
    """Per line key, the row with the latest loaded_at, restricted to ``columns`` and dealt to ``tasks`` tasks if given."""
    wanted = set(raw.columns if columns is None else [*LINE_KEY, "loaded_at", *columns])
    cols = [c for c in raw.columns if c in wanted]
    return latest_by_key(raw.select(*cols).repartition(*([tasks] if tasks else []), *LINE_KEY), LINE_KEY, "loaded_at", version_count)


def is_counted(status: str = "order_status"):
    return trim_upper(status).isin(*COUNTED_STATUSES)


def counted_lines(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Current lines whose status is COMPLETED or RETURNED."""
    cols = list(dict.fromkeys([*columns, "order_status"]))
    return current_lines(raw, cols).where(is_counted())


# ---------------------------------------------------------------- operators


def customer_features(raw: DataFrame) -> DataFrame:
    """One row of order features per loyalty customer (guests left out)."""
    lines = counted_lines(
        raw, ["customer_id", "location_id", "order_ts", "quantity", "net_amount"]
    ).where(F.col("customer_id").isNotNull())
    return entity_features(
        lines,
        "customer_id",
        {
            "n_orders": F.count_distinct("order_id"),
            "n_lines": F.count(F.lit(1)),
            "net_total": F.sum("net_amount"),
            "first_order_ts": F.min("order_ts"),
            "last_order_ts": F.max("order_ts"),
            "n_locations": F.count_distinct("location_id"),
            "return_lines": F.count_if(F.col("quantity") < 0),
        },
    )


def location_features(raw: DataFrame) -> DataFrame:
    """One row of sales features per selling location."""
    lines = counted_lines(raw, ["customer_id", "location_id", "order_ts", "net_amount"])
    return entity_features(
        lines,
        "location_id",
        {
            "n_orders": F.count_distinct("order_id"),
            "n_lines": F.count(F.lit(1)),
            "n_customers": F.count_distinct("customer_id"),
            "guest_lines": F.count_if(F.col("customer_id").isNull()),
            "net_total": F.sum("net_amount"),
            "avg_line_net": F.avg("net_amount"),
            "first_order_ts": F.min("order_ts"),
            "last_order_ts": F.max("order_ts"),
            "active_days": F.count_distinct(utc_date("order_ts")),
        },
    )


def daily_sales(raw: DataFrame) -> DataFrame:
    """Counted lines per location and UTC sales date."""
    lines = counted_lines(raw, ["location_id", "order_ts", "quantity", "net_amount"])
    return lines.groupBy("location_id", utc_date("order_ts").alias("sales_date")).agg(
        F.count_distinct("order_id").alias("n_orders"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("net_amount").alias("net_total"),
    )


def brand_market_rollup(raw: DataFrame, snapshot: DataFrame, market_lookup: DataFrame) -> DataFrame:
    """Net sales per brand and market, by each location's current attributes.

    Lines are aggregated per location before the join, so the join sees one row
    per location instead of one per line.
    """
    per_location = counted_lines(raw, ["location_id", "net_amount"]).groupBy("location_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("net_amount").alias("net_total")
    )
    attrs = snapshot.select(
        "location_id", "brand_code", F.col("enterprise_market_number").alias("market_number")
    )
    names = broadcast_if_small(market_lookup.select("market_number", "market_name"))
    return (
        per_location.join(attrs, "location_id")
        .groupBy("brand_code", "market_number")
        .agg(
            F.count(F.lit(1)).alias("n_locations"),
            F.sum("n_lines").alias("n_lines"),
            F.sum("net_total").alias("net_total"),
        )
        .join(names, "market_number", "left")
        .select("brand_code", "market_number", "market_name", "n_locations", "n_lines", "net_total")
    )


def channel_monthly(raw: DataFrame) -> DataFrame:
    """Net sales per normalised sales channel and UTC month."""
    lines = counted_lines(raw, ["sales_channel", "order_ts", "quantity", "net_amount"])
    return lines.groupBy(
        trim_upper("sales_channel").alias("sales_channel"), utc_month("order_ts").alias("sales_month")
    ).agg(
        F.count_distinct("order_id").alias("n_orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("net_amount").alias("net_total"),
    )


def top_locations(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` locations with the largest net sales, ranked 1..k.

    The top-k runs distributed (each partition keeps its best ``k``), so the
    rank window only ever sees ``k`` rows.
    """
    totals = (
        counted_lines(raw, ["location_id", "net_amount"])
        .groupBy("location_id")
        .agg(F.sum("net_amount").alias("net_total"))
        .where(F.col("net_total").isNotNull())
    )
    top = totals.orderBy(F.desc("net_total"), F.asc("location_id")).limit(k)
    w = Window.orderBy(F.desc("net_total"), F.asc("location_id"))
    return top.select(F.row_number().over(w).alias("rank"), "location_id", "net_total")


def orphan_locations(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """Locations of current lines that no location record carries."""
    per_location = (
        current_lines(raw, ["location_id", "order_ts"])
        .groupBy("location_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.min("order_ts").alias("first_order_ts"),
            F.max("order_ts").alias("last_order_ts"),
        )
    )
    known = locations.select("location_id").where(F.col("location_id").isNotNull()).distinct()
    return per_location.join(known, "location_id", "left_anti")


def late_lines(raw: DataFrame, hours: float = 48.0) -> DataFrame:
    """Distinct deliveries that reached the lake more than ``hours`` after the order.

    The delay filter runs before de-duplication, so only late rows shuffle.
    """
    delay = (F.unix_micros("loaded_at") - F.unix_micros("order_ts")) / F.lit(float(_HOUR_MICROS))
    return (
        raw.select("order_id", "line_number", "loaded_at", "order_ts")
        .where(F.unix_micros("loaded_at") - F.unix_micros("order_ts") > F.lit(int(hours * _HOUR_MICROS)))
        .dropDuplicates(["order_id", "line_number", "loaded_at"])
        .withColumn("delay_hours", delay)
    )


def returns_rate(raw: DataFrame) -> DataFrame:
    """Units sold and returned per location and the returned share."""
    lines = counted_lines(raw, ["location_id", "quantity"])
    agg = lines.groupBy("location_id").agg(
        F.coalesce(F.sum(F.when(F.col("quantity") > 0, F.col("quantity"))), F.lit(0)).cast("bigint").alias("sold_units"),
        F.coalesce(F.sum(F.when(F.col("quantity") < 0, -F.col("quantity"))), F.lit(0)).cast("bigint").alias("returned_units"),
    )
    return agg.withColumn(
        "return_rate",
        F.when(F.col("sold_units") != 0, F.col("returned_units") / F.col("sold_units")),
    )


def promo_usage(raw: DataFrame) -> DataFrame:
    """Counted lines and net sales per promotion code (each distinct code once per line)."""
    lines = counted_lines(raw, ["promo_codes", "net_amount"])
    return (
        lines.select(F.explode(F.array_distinct("promo_codes")).alias("promo_code"), "net_amount")
        .where(F.col("promo_code").isNotNull())
        .groupBy("promo_code")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("net_amount").alias("net_total"))
    )


def payment_mix(raw: DataFrame) -> DataFrame:
    """Counted lines, net sales and mean installments per payment method."""
    lines = counted_lines(raw, ["payment", "net_amount"])
    return lines.groupBy(F.col("payment.method").alias("method")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("net_amount").alias("net_total"),
        F.avg("payment.installments").alias("avg_installments"),
    )


def currency_mismatches(raw: DataFrame, snapshot: DataFrame, market_lookup: DataFrame) -> DataFrame:
    """Current lines whose currency disagrees with their location's market currency.

    The location-to-currency mapping has one narrow row per location. When it
    proves to hold at most ``MAPPING_BROADCAST_ROWS`` rows it is broadcast, so
    the lines (already shuffled once by line key) are not shuffled again by
    location and a location holding a large share of lines costs nothing
    extra. A larger mapping keeps a shuffled join, where adaptive execution
    splits a skewed location's partition.
    """
    lines = current_lines(raw, ["location_id", "currency"])
    currencies = broadcast_if_small(
        market_lookup.select(
            F.col("market_number").alias("enterprise_market_number"),
            F.col("currency").alias("market_currency"),
        )
    )
    mapping = snapshot.select("location_id", "enterprise_market_number").join(
        currencies, "enterprise_market_number", "left"
    )
    reason = F.when(F.col("market_currency").isNull(), F.lit("no_market")).when(
        F.col("currency").isNull() | (F.col("currency") != F.col("market_currency")), F.lit("mismatch")
    )
    mapping = broadcast_if_small(mapping.select("location_id", "market_currency"), MAPPING_BROADCAST_ROWS)
    return (
        lines.withColumn("currency", trim_upper("currency"))
        .join(mapping, "location_id", "left")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("order_id", "line_number", "location_id", "currency", "market_currency", "reason")
    )


def line_corrections(raw: DataFrame) -> DataFrame:
    """Lines re-sent with changes: version count, first and last version."""
    version = F.struct("loaded_at", "order_status", "net_amount")
    agg = (
        raw.groupBy(*LINE_KEY)
        .agg(
            F.count_distinct("loaded_at").alias("n_versions"),
            F.min_by(version, F.col("loaded_at")).alias("first"),
            F.max_by(version, F.col("loaded_at")).alias("last"),
        )
        .where(F.col("n_versions") >= 2)
    )
    return agg.select(
        *LINE_KEY,
        "n_versions",
        F.col("first.loaded_at").alias("first_loaded_at"),
        F.col("last.loaded_at").alias("last_loaded_at"),
        F.col("first.order_status").alias("first_status"),
        F.col("last.order_status").alias("last_status"),
        F.col("first.net_amount").alias("first_net_amount"),
        F.col("last.net_amount").alias("last_net_amount"),
    )


def approx_distinct_customers(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct loyalty customers per location.

    A sketch takes about 12 KB, so locations are dealt out evenly before any are made:
    each task holds those of its own locations only. A busy location sends each customer once.
    """
    pairs = counted_lines(raw, ["location_id", "customer_id"]).select("location_id", "customer_id").distinct()
    # With a given number, small partitions aren't merged again.
    lines = pairs.repartition(SKETCH_PARTITIONS, "location_id")
    return lines.groupBy("location_id").agg(F.approx_count_distinct("customer_id", rsd).alias("n_customers"))


def approx_net_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of line net amount per location.

    Each location keeps a fixed-size quantile sketch, merged across mappers,
    so a location with a third of all lines costs no more memory than any other.
    """
    lines = counted_lines(raw, ["location_id", "net_amount"]).where(F.col("net_amount").isNotNull())
    agg = lines.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("net_amount", [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select("location_id", "n", F.col("q")[0].alias("median_net"), F.col("q")[1].alias("p90_net"))


# --------------------------------------------------------------------- jobs


def order_line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current version of every line, with its number of distinct versions.

    Rows equal in (order_id, line_number, loaded_at) are copies, so distinct
    versions are distinct loaded_at values.
    """
    raw = raw_order_sales(spark, base_dir)
    return current_lines(raw, version_count="n_versions")


def customer_order_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_features(raw_order_sales(spark, base_dir))


def location_sales_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return location_features(raw_order_sales(spark, base_dir))


def daily_location_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_sales(raw_order_sales(spark, base_dir))


def brand_market_sales_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    snapshot = latest_snapshot(curated_locations(spark, base_dir), ["brand_code", "enterprise_market_number"])
    return brand_market_rollup(raw_order_sales(spark, base_dir), snapshot, markets(spark, base_dir))


def channel_monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return channel_monthly(raw_order_sales(spark, base_dir))


def top_locations_by_net_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_locations(raw_order_sales(spark, base_dir), 10)


def orphan_order_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    return orphan_locations(raw_order_sales(spark, base_dir), raw_locations(spark, base_dir))


def late_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_lines(raw_order_sales(spark, base_dir), 48.0)


def returns_rate_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return returns_rate(raw_order_sales(spark, base_dir))


def promo_code_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return promo_usage(raw_order_sales(spark, base_dir))


def payment_method_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return payment_mix(raw_order_sales(spark, base_dir))


def currency_mismatch_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    snapshot = latest_snapshot(curated_locations(spark, base_dir), ["enterprise_market_number"])
    return currency_mismatches(raw_order_sales(spark, base_dir), snapshot, markets(spark, base_dir))


def order_line_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    return line_corrections(raw_order_sales(spark, base_dir))


def approx_distinct_customers_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_customers(raw_order_sales(spark, base_dir))


def approx_net_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_net_quantiles(raw_order_sales(spark, base_dir))


# ------------------------------------------------------------- DuckDB oracles
# The same results stated in DuckDB SQL over the raw tables as views.

CURRENT_LINES_SQL = """
SELECT * FROM order_sales
QUALIFY row_number() OVER (PARTITION BY order_id, line_number ORDER BY loaded_at DESC) = 1"""

COUNTED_LINES_SQL = f"""
SELECT * FROM ({CURRENT_LINES_SQL}) WHERE upper(trim(order_status)) IN ('COMPLETED', 'RETURNED')"""

_UTC_DATE = "CAST(timezone('UTC', order_ts) AS DATE)"

ORDER_LINE_DEDUP_SQL = f"""
WITH cur AS ({CURRENT_LINES_SQL}),
versions AS (SELECT order_id, line_number, count(*) AS n_versions
             FROM (SELECT DISTINCT * FROM order_sales) GROUP BY order_id, line_number)
SELECT cur.*, versions.n_versions FROM cur JOIN versions USING (order_id, line_number)"""

CUSTOMER_ORDER_FEATURES_SQL = f"""
SELECT customer_id, count(DISTINCT order_id) AS n_orders, count(*) AS n_lines,
       sum(net_amount) AS net_total, min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts,
       count(DISTINCT location_id) AS n_locations, count(*) FILTER (WHERE quantity < 0) AS return_lines
FROM ({COUNTED_LINES_SQL}) WHERE customer_id IS NOT NULL GROUP BY customer_id"""

LOCATION_SALES_FEATURES_SQL = f"""
SELECT location_id, count(DISTINCT order_id) AS n_orders, count(*) AS n_lines,
       count(DISTINCT customer_id) AS n_customers, count(*) FILTER (WHERE customer_id IS NULL) AS guest_lines,
       sum(net_amount) AS net_total, avg(net_amount) AS avg_line_net,
       min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts,
       count(DISTINCT {_UTC_DATE}) AS active_days
FROM ({COUNTED_LINES_SQL}) GROUP BY location_id"""

DAILY_LOCATION_SALES_SQL = f"""
SELECT location_id, {_UTC_DATE} AS sales_date, count(DISTINCT order_id) AS n_orders, count(*) AS n_lines,
       CAST(sum(quantity) AS BIGINT) AS units, sum(net_amount) AS net_total
FROM ({COUNTED_LINES_SQL}) GROUP BY ALL"""

_SNAPSHOT_SQL = """
SELECT * FROM (SELECT location_id, epoch_id, record_id, enterprise_brand_code AS brand_code,
                      enterprise_market_number FROM locations WHERE location_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY epoch_id DESC, record_id DESC) = 1"""

BRAND_MARKET_SALES_ROLLUP_SQL = f"""
SELECT s.brand_code, s.enterprise_market_number AS market_number, m.market_name,
       count(DISTINCT c.location_id) AS n_locations, count(*) AS n_lines, sum(c.net_amount) AS net_total
FROM ({COUNTED_LINES_SQL}) c JOIN ({_SNAPSHOT_SQL}) s USING (location_id)
LEFT JOIN markets m ON s.enterprise_market_number = m.market_number
GROUP BY ALL"""

CHANNEL_MONTHLY_SALES_SQL = f"""
SELECT upper(trim(sales_channel)) AS sales_channel, strftime({_UTC_DATE}, '%Y-%m') AS sales_month,
       count(DISTINCT order_id) AS n_orders, CAST(sum(quantity) AS BIGINT) AS units,
       sum(net_amount) AS net_total
FROM ({COUNTED_LINES_SQL}) GROUP BY ALL"""

TOP_LOCATIONS_BY_NET_SALES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY net_total DESC, location_id) AS INTEGER) AS rank,
       location_id, net_total
FROM (SELECT location_id, sum(net_amount) AS net_total FROM ({COUNTED_LINES_SQL})
      GROUP BY location_id HAVING sum(net_amount) IS NOT NULL)
ORDER BY net_total DESC, location_id LIMIT 10"""

ORPHAN_ORDER_LOCATIONS_SQL = f"""
SELECT location_id, count(*) AS n_lines, min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts
FROM ({CURRENT_LINES_SQL})
WHERE location_id NOT IN (SELECT location_id FROM locations WHERE location_id IS NOT NULL)
GROUP BY location_id"""

LATE_ORDER_LINES_SQL = """
SELECT DISTINCT order_id, line_number, loaded_at, order_ts,
       (epoch_us(loaded_at) - epoch_us(order_ts)) / 3600000000.0 AS delay_hours
FROM order_sales WHERE epoch_us(loaded_at) - epoch_us(order_ts) > 48 * 3600000000"""

RETURNS_RATE_BY_LOCATION_SQL = f"""
SELECT location_id, sold_units, returned_units,
       CASE WHEN sold_units <> 0 THEN returned_units / sold_units END AS return_rate
FROM (SELECT location_id,
             CAST(coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) AS BIGINT) AS sold_units,
             CAST(coalesce(sum(-quantity) FILTER (WHERE quantity < 0), 0) AS BIGINT) AS returned_units
      FROM ({COUNTED_LINES_SQL}) GROUP BY location_id)"""

PROMO_CODE_USAGE_SQL = f"""
SELECT promo_code, count(*) AS n_lines, sum(net_amount) AS net_total
FROM (SELECT unnest(list_distinct(promo_codes)) AS promo_code, net_amount FROM ({COUNTED_LINES_SQL}))
WHERE promo_code IS NOT NULL GROUP BY promo_code"""

PAYMENT_METHOD_MIX_SQL = f"""
SELECT payment.method AS method, count(*) AS n_lines, sum(net_amount) AS net_total,
       avg(payment.installments) AS avg_installments
FROM ({COUNTED_LINES_SQL}) GROUP BY ALL"""

CURRENCY_MISMATCH_LINES_SQL = f"""
SELECT order_id, line_number, location_id, currency, market_currency,
       CASE WHEN market_currency IS NULL THEN 'no_market' ELSE 'mismatch' END AS reason
FROM (SELECT c.order_id, c.line_number, c.location_id, upper(trim(c.currency)) AS currency,
             m.currency AS market_currency
      FROM ({CURRENT_LINES_SQL}) c
      LEFT JOIN ({_SNAPSHOT_SQL}) s USING (location_id)
      LEFT JOIN markets m ON s.enterprise_market_number = m.market_number)
WHERE market_currency IS NULL OR currency IS NULL OR currency <> market_currency"""

ORDER_LINE_CORRECTIONS_SQL = """
SELECT order_id, line_number, n_versions,
       f.loaded_at AS first_loaded_at, l.loaded_at AS last_loaded_at,
       f.order_status AS first_status, l.order_status AS last_status,
       f.net_amount AS first_net_amount, l.net_amount AS last_net_amount
FROM (SELECT order_id, line_number, count(*) AS n_versions,
             arg_min({'loaded_at': loaded_at, 'order_status': order_status, 'net_amount': net_amount},
                     loaded_at) AS f,
             arg_max({'loaded_at': loaded_at, 'order_status': order_status, 'net_amount': net_amount},
                     loaded_at) AS l
      FROM (SELECT DISTINCT * FROM order_sales) GROUP BY order_id, line_number HAVING count(*) >= 2)"""
