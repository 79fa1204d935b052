"""Features as they were known in the past: at month ends, and when a scoring request arrived.

Order lines are loaded late and corrected, so features computed today tell more than anyone knew then.
These jobs use each version of a line only while it was the newest one loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.functions.dates import utc_date
from featurekit.operators.history import feature_history, held_in, signed_changes, totals_as_of, valid_versions
from featurekit.plans.payloads import VALIDATE_PAYLOADS_SQL, payload_positions, raw_payloads
from featurekit.plans.sales import LINE_KEY, is_counted, raw_order_sales
from featurekit.sources.storage import write_once


def month_number(at: str) -> Column:
    """The UTC month of a timestamp, counted from year 0."""
    return F.year(utc_date(at)) * 12 + F.month(utc_date(at)) - 1


def customer_history(raw: DataFrame) -> DataFrame:
    """The customer order features as known at the end of every month in which lines were loaded."""
    months = [r[0] for r in raw.select(month_number("loaded_at").alias("month")).distinct().collect()]
    columns = ["customer_id", "location_id", "order_ts", "quantity", "net_amount", "order_status"]
    lines = valid_versions(raw.select(*LINE_KEY, "loaded_at", *columns), LINE_KEY, "loaded_at", month_number("loaded_at"))
    counted = lines.where(is_counted() & F.col("customer_id").isNotNull()).drop("line_number", "loaded_at", "order_status")
    history = feature_history(
        write_once(held_in(counted), "customer-history"),
        "customer_id",
        sorted(months),
        {
            "n_lines": ("sum", F.lit(1)),
            "net_total": ("sum", F.col("net_amount")),
            "first_order_ts": ("min", F.col("order_ts")),
            "last_order_ts": ("max", F.col("order_ts")),
            "return_lines": ("sum", F.when(F.col("quantity") < 0, 1).otherwise(0)),
        },
        {"n_orders": "order_id", "n_locations": "location_id"},
    )
    month_end = F.last_day(F.make_date(F.floor(F.col("period") / 12).cast("int"), F.col("period") % 12 + 1, F.lit(1)))
    features = ["n_orders", "n_lines", "net_total", "first_order_ts", "last_order_ts", "n_locations", "return_lines"]
    return history.select(month_end.alias("as_of_date"), "customer_id", *features)


def payload_skew(payloads: DataFrame, raw: DataFrame) -> DataFrame:
    """The features that each scoring request carried, beside those known when it arrived."""
    lines = valid_versions(
        raw.select(*LINE_KEY, "loaded_at", "location_id", "net_amount", "order_status"), LINE_KEY, "loaded_at"
    )
    changes = signed_changes(lines.where(is_counted()), "location_id", "order_id", F.col("net_amount"))
    sums = ["elements", "amount", "present"]
    asked = payload_positions(payloads).where(F.col("location_id").isNotNull()).drop("channel")
    changes, asked = write_once(changes, "location-changes"), write_once(asked, "payload-positions")
    known = totals_as_of(changes, asked, "location_id", "received_at", sums)
    ticket = F.when((F.col("elements") > 0) & (F.col("present") > 0), F.col("amount") / F.col("elements"))
    return known.select(
        "request_id",
        "position",
        "received_at",
        "model_name",
        "location_id",
        "order_count",
        F.coalesce("elements", F.lit(0)).cast("bigint").alias("known_order_count"),
        "avg_ticket",
        ticket.alias("known_avg_ticket"),
    )


# --------------------------------------------------------------------- jobs


def customer_feature_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_history(raw_order_sales(spark, base_dir))


def payload_feature_skew(spark: SparkSession, base_dir: str) -> DataFrame:
    return payload_skew(raw_payloads(spark, base_dir), raw_order_sales(spark, base_dir))


# ------------------------------------------------------------- DuckDB oracles

CUSTOMER_FEATURE_HISTORY_SQL = """
WITH months AS (
  SELECT DISTINCT date_trunc('month', timezone('UTC', loaded_at)) AS month FROM order_sales),
known AS (
  SELECT CAST(month + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS as_of_date, order_sales.*
  FROM months JOIN order_sales ON timezone('UTC', loaded_at) < month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY month, order_id, line_number ORDER BY loaded_at DESC) = 1)
SELECT as_of_date, customer_id, count(DISTINCT order_id) AS n_orders, count(*) AS n_lines,
       sum(net_amount) AS net_total, min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts,
       count(DISTINCT location_id) AS n_locations, count(*) FILTER (WHERE quantity < 0) AS return_lines
FROM known WHERE customer_id IS NOT NULL AND upper(trim(order_status)) IN ('COMPLETED', 'RETURNED')
GROUP BY ALL"""

PAYLOAD_FEATURE_SKEW_SQL = f"""
WITH valid AS (
  SELECT DISTINCT request_id, received_at, model_name, CAST(payload AS JSON) AS pj FROM feature_payloads
  WHERE request_id IN (SELECT request_id FROM ({VALIDATE_PAYLOADS_SQL}) WHERE is_valid)),
places AS (
  SELECT *, CAST(unnest(range(CAST(json_array_length(pj, '$.location_id') AS BIGINT))) AS INTEGER) AS position FROM valid),
asked AS (
  SELECT request_id, position, received_at, model_name,
         CAST(pj ->> ('$.location_id[' || position || ']') AS BIGINT) AS location_id,
         CAST(pj ->> ('$.order_count[' || position || ']') AS BIGINT) AS order_count,
         CAST(pj ->> ('$.avg_ticket[' || position || ']') AS DOUBLE) AS avg_ticket
  FROM places),
moments AS (SELECT DISTINCT location_id, received_at FROM asked),
-- Every version of the lines that any version places at the location, so that moved lines leave it.
known AS (
  SELECT m.location_id AS asked_id, received_at, o.*
  FROM moments m
  JOIN (SELECT DISTINCT location_id, order_id, line_number FROM order_sales) l ON l.location_id = m.location_id
  JOIN order_sales o ON o.order_id = l.order_id AND o.line_number = l.line_number AND o.loaded_at <= received_at
  QUALIFY row_number() OVER (PARTITION BY m.location_id, received_at, o.order_id, o.line_number ORDER BY loaded_at DESC) = 1),
features AS (
  SELECT location_id, received_at, count(DISTINCT order_id) AS n_orders, sum(net_amount) AS net_total
  FROM known WHERE location_id = asked_id AND upper(trim(order_status)) IN ('COMPLETED', 'RETURNED') GROUP BY ALL)
SELECT request_id, position, received_at, model_name, location_id, order_count,
       coalesce(n_orders, 0) AS known_order_count, avg_ticket, net_total / n_orders AS known_avg_ticket
FROM asked LEFT JOIN features USING (location_id, received_at) WHERE location_id IS NOT NULL"""
