"""Aggregates as they stood at many past moments, computed in one pass over versioned rows.

Rows arrive in versions. A version counts from its own load until the next version of the same key is
loaded, so every version has an interval of validity. Features at a moment cover the versions valid
then. Instead of one run per moment, two forms work from the intervals:

- by period (``held_in``, ``feature_history``): a version that lasts to the end of the history is one
  row, added to all later periods by a running total; a replaced one is a row for each period end it
  lived through. Nothing is ever subtracted, so minima, maxima and distinct counts work too.
- by instant (``signed_changes``, ``totals_as_of``): a version adds its values when it is loaded and
  takes them back when it is replaced; a request sees the sum of all changes up to its own time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurekit.operators.dedup import latest_by_key

_MERGE = {"sum": F.sum, "min": F.min, "max": F.max}
_HOUR_MICROS = 3_600_000_000
_ROWS = "__rows"
#: Stored rows that one task aggregates, on average.
TASK_ROWS = 500_000


def valid_versions(df: DataFrame, keys: Sequence[str], loaded: str, period: Column | None = None) -> DataFrame:
    """Every version of every key with its validity, ``since`` (included) to ``until`` (excluded).

    Both are loading times, or periods if ``period`` gives the period of ``loaded``; then only the last
    version of each period remains, as no period end ever saw the others. ``until`` is null for the
    current version. Equal rows count once. Rows are dealt by the first key before anything else, as
    combining the few versions of a key earlier would sort whole input splits.
    """
    dealt = df.withColumn("since", F.col(loaded) if period is None else period).repartition(keys[0])
    latest = latest_by_key(dealt, [*keys, "since"], loaded)
    order = Window.partitionBy(*keys).orderBy("since")
    return latest.withColumn("until", F.lead("since").over(order))


def held_in(versions: DataFrame) -> DataFrame:
    """Turn validity in whole-numbered periods into ``period`` and ``lasting``.

    A current version is one row that lasts from its first period on. A replaced one is a row for each
    period at whose end it was valid.
    """
    ends = F.when(F.col("until").isNull(), F.array("since")).otherwise(F.sequence("since", F.col("until") - 1))
    rows = versions.withColumn("lasting", F.col("until").isNull()).withColumn("period", F.explode(ends))
    return rows.drop("since", "until")


def distinct_by_period(held: DataFrame, entity: str, column: str, alias: str, tasks: int) -> DataFrame:
    """How many distinct values of ``column`` each entity gains in a period, lastingly or just for it.

    The rows are dealt to ``tasks`` tasks by entity and value, what they gain by entity and period.
    """
    lasting = F.col("lasting")
    known = held.where(F.col(column).isNotNull()).select(entity, column, "period", "lasting")
    values = known.repartition(tasks, entity, column).groupBy(entity, column).agg(
        F.min(F.when(lasting, F.col("period"))).alias("since"),
        F.collect_set(F.when(~lasting, F.col("period"))).alias("brief"),
    )
    # A brief period that a lasting one covers adds nothing.
    alone = F.filter("brief", lambda p: F.col("since").isNull() | (p < F.col("since")))
    starts = F.filter(F.array("since"), lambda p: p.isNotNull())
    gains = F.concat(
        F.transform(starts, lambda p: F.struct(p.alias("period"), F.lit(True).alias("lasting"))),
        F.transform(alone, lambda p: F.struct(p.alias("period"), F.lit(False).alias("lasting"))),
    )
    dealt = values.select(entity, F.inline(gains)).repartition(tasks, entity, "period")
    return dealt.groupBy(entity, "period", "lasting").agg(F.count(F.lit(1)).alias(alias))


def feature_history(
    held: DataFrame,
    entity: str,
    periods: Sequence[int],
    features: Mapping[str, tuple[str, Column]],
    distinct: Mapping[str, str],
) -> DataFrame:
    """One row of features per entity and each of ``periods`` at whose end it had a valid row.

    ``features`` maps a name to how it is merged ('sum', 'min' or 'max') and its value in a row of
    ``held``; ``distinct`` maps a name to the column whose distinct values it counts. ``held`` is read
    once for the features and once for each distinct count, so it should be a stored table. Its rows go
    to as many tasks as their number needs, so that none holds more groups when the table grows.
    """
    tasks = 1 + held.count() // TASK_ROWS
    features = {**features, _ROWS: ("sum", F.lit(1))}
    merges = {name: how for name, (how, _) in features.items()} | dict.fromkeys(distinct, "sum")
    keys = [entity, "period", "lasting"]
    values = held.select(*keys, *[value.alias(name) for name, (_, value) in features.items()])
    parts = values.repartition(tasks, entity, "period").groupBy(*keys).agg(*[_MERGE[how](name).alias(name) for name, (how, _) in features.items()])
    for name, column in distinct.items():
        parts = parts.unionByName(distinct_by_period(held, entity, column, name, tasks), allowMissingColumns=True)
    sides = {"lasting": F.col("lasting"), "brief": ~F.col("lasting")}
    changes = parts.groupBy(entity, "period").agg(
        *[_MERGE[how](F.when(side, F.col(name))).alias(f"{at}_{name}") for name, how in merges.items() for at, side in sides.items()]
    )
    order = Window.partitionBy(entity).orderBy("period")
    running = changes.select(
        entity,
        "period",
        F.lead("period").over(order).alias("next"),
        *[_MERGE[how](f"lasting_{name}").over(order).alias(f"lasting_{name}") for name, how in merges.items()],
        *[f"brief_{name}" for name in merges],
    )
    # What has changed in a period holds until the entity's next change.
    wanted = F.array(*[F.lit(p) for p in periods]).cast("array<int>")
    until_next = F.filter(wanted, lambda p: (p >= F.col("period")) & (F.col("next").isNull() | (p < F.col("next"))))
    held_at = running.withColumn("at", F.explode(until_next))

    def value(name: str) -> Column:
        lasting, brief = F.col(f"lasting_{name}"), F.col(f"brief_{name}")
        both = {"sum": F.coalesce(lasting + brief, lasting, brief), "min": F.least(lasting, brief), "max": F.greatest(lasting, brief)}
        merged = F.when(F.col("at") == F.col("period"), both[merges[name]]).otherwise(lasting)
        return F.coalesce(merged, F.lit(0)) if name in distinct else merged

    rows = held_at.where(value(_ROWS) > 0)
    return rows.select(F.col("at").alias("period"), entity, *[value(name).alias(name) for name in merges if name != _ROWS])


def signed_changes(versions: DataFrame, entity: str, element: str, amount: Column) -> DataFrame:
    """What each version adds to its entity when it is loaded and takes back when it is replaced.

    Returns ``entity, at, elements, amount, present``: the change in the number of distinct elements
    that have a valid row, in the sum of amounts, and in how many of these aren't null. Amounts must be
    finite, since nothing can be taken back from an infinite sum.
    """
    held = versions.select(entity, element, "since", "until", amount.cast("double").alias("amount"))
    sides = F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign")))
    events = held.select(entity, element, "amount", F.inline(sides)).where(F.col("at").isNotNull())
    per_element = events.groupBy(entity, element, "at").agg(
        F.sum("sign").alias("rows"),
        F.sum(F.col("amount") * F.col("sign")).alias("amount"),
        F.sum(F.when(F.col("amount").isNotNull(), F.col("sign"))).alias("present"),
    )
    rows = F.sum("rows").over(Window.partitionBy(entity, element).orderBy("at"))
    counted = (rows > 0).cast("int") - (rows - F.col("rows") > 0).cast("int")
    return per_element.select(entity, "at", counted.alias("elements"), "amount", "present")


def totals_as_of(changes: DataFrame, requests: DataFrame, key: str, at: str, sums: Sequence[str]) -> DataFrame:
    """Add to every request the total of its key's ``changes`` up to and including its own time.

    ``changes`` has ``key``, ``at`` and the columns ``sums``; ``requests`` has ``key`` and the time
    column named by ``at``. Time is split into hours. Each hour's opening balance comes from hourly
    totals, so requests and changes are only sorted within a key's hour, and a key that holds a third
    of all rows spreads over as many tasks as it has busy hours. Totals are null before the first
    change. Requests with a null key or time are returned with null totals. Both tables are read more
    than once, so they should be stored ones.
    """
    hour = F.floor(F.unix_micros(at) / F.lit(_HOUR_MICROS))
    moved = changes.select(F.col(key), F.col("at").alias(at), *sums).withColumn("__hour", hour)
    hourly = moved.groupBy(key, "__hour").agg(*[F.sum(c).alias(c) for c in sums])
    asked = requests.withColumn("__hour", hour)
    # An hour with requests but without changes opens with the balance of the last one before it.
    hours = hourly.unionByName(asked.select(key, "__hour").distinct(), allowMissingColumns=True)
    before = Window.partitionBy(key).orderBy("__hour").rowsBetween(Window.unboundedPreceding, -1)
    opening = hours.groupBy(key, "__hour").agg(*[F.sum(c).alias(c) for c in sums])
    opening = opening.select(key, "__hour", *[F.sum(c).over(before).alias(c) for c in sums])
    busy = asked.select(key, "__hour").distinct()
    opening = opening.join(busy, [key, "__hour"], "left_semi").withColumn("__order", F.lit(0))
    within = moved.join(busy, [key, "__hour"], "left_semi").withColumn("__order", F.lit(1))
    rows = F.struct(*[F.col(c) for c in requests.columns]).alias("__request")
    asked = asked.select(key, at, "__hour", F.lit(2).alias("__order"), rows)
    # The opening balance comes first, then all changes of the hour by time, those of a request's own instant before it.
    every = within.unionByName(opening, allowMissingColumns=True).unionByName(asked, allowMissingColumns=True)
    so_far = Window.partitionBy(key, "__hour").orderBy(F.col(at).asc_nulls_first(), "__order").rowsBetween(Window.unboundedPreceding, 0)
    totals = every.select("__request", *[F.sum(c).over(so_far).alias(c) for c in sums]).where(F.col("__request").isNotNull())
    return totals.select("__request.*", *sums)
