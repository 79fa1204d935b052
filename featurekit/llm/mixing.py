"""Weighted fair queueing: mix sources to target weights by virtual finish times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurekit.llm.tables import without
from featurekit.llm.words import WORD_PATTERN

#: Rows that one task orders, on average.
BUCKET_ROWS = 4_000


def count_words(text: Column) -> Column:
    """Number of words in a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_passes: int) -> DataFrame:
    """Tokens that each source contributes: ``source, source_size, target``.

    ``sizes`` has one row per source. Sources in code-point order, null last,
    take the ``weights`` in turn, repeating. Together they get ``share`` of all
    tokens. No target exceeds ``max_passes`` times its source's size: the excess
    goes to the others by weight. All targets equal ``min(cap, level * weight)``
    for one common level, which running sums over the sources find directly.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy("_ratio", "_rank")
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    ranked = sizes.withColumn("_rank", F.row_number().over(by_name) - 1)
    capped = (
        ranked.withColumn("_weight", F.get(cycle, F.col("_rank") % len(weights)))
        .withColumn("_cap", F.col("source_size") * float(max_passes))
        .withColumn("_ratio", F.col("_cap") / F.col("_weight"))
    )
    earlier = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    later = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = Window.partitionBy(F.lit(0))
    # If all sources before this one are at their caps, the rest shares what is left at this level.
    left = F.sum("source_size").over(everywhere) * float(share) - F.coalesce(F.sum("_cap").over(earlier), F.lit(0.0))
    levels = capped.withColumn("_level", left / F.sum("_weight").over(later))
    level = F.min(F.when(F.col("_level") <= F.col("_ratio"), F.struct("_ratio", "_rank", "_level"))).over(everywhere)
    return levels.withColumn("_common", level["_level"]).select(
        "source",
        "source_size",
        F.least("_cap", F.coalesce(F.col("_common") * F.col("_weight"), F.col("_cap"))).alias("target"),
    )


def queue_documents(
    docs: DataFrame,
    weights: Sequence[float],
    share: float = 1.5,
    max_passes: int = 2,
    seed: int = 17,
    size: Column | None = None,
) -> DataFrame:
    """Give each document its place in the mix.

    Adds ``size`` (words, or the given column), ``source_size``, ``target``,
    ``finish`` (virtual finish time of the first pass) and ``passes`` (how often
    the mix takes the document, 0 to ``max_passes``); same-named columns are
    replaced. Documents of a source queue in an order drawn from ``seed``,
    ``doc_id`` and ``size``. A document finishes when the tokens queued up to and
    including it reach that share of the source's target, so at time 1 the whole
    budget is used up and the queue is cut: a document across the cut is taken if
    at least half of it fits. Sources without words have targets of 0 and null
    finish times. Reruns give the same mix.

    Running sums are taken per bucket of the drawn order and lifted by the sums
    of earlier buckets, so a source of any size spreads over many tasks.
    """
    size = count_words(F.col("text")) if size is None else size
    docs = without(docs.withColumn("_size", size), "size", "source_size", "target", "finish", "passes")
    drawn = docs.withColumnRenamed("_size", "size").withColumn("_order", F.xxhash64(F.lit(seed), "doc_id", "size"))
    buckets = max(1, docs.count() // BUCKET_ROWS)
    # The drawn order as a fraction of its range; buckets follow it.
    place = F.floor((F.col("_order") / F.lit(2.0**64) + 0.5) * buckets)
    drawn = drawn.withColumn("_bucket", F.least(place, F.lit(buckets - 1)).cast("int"))

    sums = drawn.groupBy("source", "_bucket").agg(F.sum("size").alias("_sum"))
    targets = source_targets(sums.groupBy("source").agg(F.sum("_sum").alias("source_size")), weights, share, max_passes)
    earlier = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).alias("s")
    starts = starts.join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        F.col("s.source").alias("_source"), F.col("_bucket").alias("_in"), "_before", "source_size", "target"
    )

    within = Window.partitionBy("source", "_bucket").orderBy("_order", "doc_id", "size")
    queued = drawn.withColumn("_upto", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    joined = queued.join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_in")))
    upto = F.col("_before") + F.col("_upto")
    fits = F.floor((F.col("target") - upto + F.col("size") / 2) / F.nullif("source_size", F.lit(0))) + 1
    return (
        joined.withColumn("finish", upto / F.nullif("target", F.lit(0.0)))
        .withColumn("passes", F.coalesce(F.least(F.greatest(fits, F.lit(0)), F.lit(max_passes)), F.lit(0)).cast("int"))
        .drop("_order", "_bucket", "_upto", "_before", "_source", "_in")
    )


def mix_documents(docs: DataFrame, weights: Sequence[float], share: float = 1.5, max_passes: int = 2) -> DataFrame:
    """The mix itself: the columns of ``docs``, a row for each pass, in queue order.

    Later passes of a source follow its earlier ones. The result is range-sorted
    by virtual finish time, so any leading part of it holds the sources at their
    target weights.
    """
    # A row travels as one column, so that no name of its own can clash.
    rows = docs.select("doc_id", "source", count_words(F.col("text")).alias("words"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    queued = queue_documents(rows, weights, share, max_passes, size=F.col("words"))
    a_pass = F.explode(F.sequence(F.lit(0), F.col("passes") - 1)).alias("_pass")
    taken = queued.where("passes > 0").select("*", a_pass)
    lag = F.col("_pass") * F.col("source_size") / F.nullif("target", F.lit(0.0))
    return taken.orderBy(F.col("finish") + lag, "doc_id").select("row.*")
