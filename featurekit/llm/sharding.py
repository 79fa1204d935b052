"""Jump consistent hashing: keys to shards without a ring table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from featurekit.llm.tables import materialize, without


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each unsigned 64-bit key (Lamping and Veach's jump consistent hash).

    With one more shard a key either stays where it is or moves into the new one.
    """
    key = keys.astype(np.uint64, copy=True)
    shard = np.zeros(len(key), dtype=np.int64)
    jump = np.zeros(len(key), dtype=np.int64)
    moving = np.arange(len(key))
    while len(moving):
        shard[moving] = jump[moving]
        key[moving] = key[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        scale = float(1 << 31) / ((key[moving] >> np.uint64(33)).astype(np.float64) + 1.0)
        jump[moving] = ((shard[moving] + 1) * scale).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return shard.astype(np.int32)


def shard_rows(rows: DataFrame, key: Column, shards: int) -> DataFrame:
    """Add ``shard``, ``grown_shard`` and ``slot`` to every row.

    ``shard`` (0 to ``shards`` - 1) depends on the key and ``shards`` alone, and
    ``grown_shard`` is the shard with one more of them. ``slot`` numbers the rows
    of a shard from 0 without gaps. Rows with equal keys, null ones included,
    share a shard; columns of ``rows`` under the three names are replaced.

    Rows are numbered where they lie: each task counts its own rows per shard,
    and a small table of earlier tasks' counts lifts them to their final slots.
    No shard's rows meet in one task, however many rows share a key.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    rows = without(rows, "shard", "grown_shard", "slot", "_part", "_local")
    added = {"shard": IntegerType(), "grown_shard": IntegerType(), "_part": LongType(), "_local": LongType()}
    schema = StructType([*rows.schema.fields, *(StructField(name, kind) for name, kind in added.items())])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(shards, dtype=np.int64)
        part = TaskContext.get().partitionId()
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            shard = jump_hash(keys, shards)
            order = np.argsort(shard, kind="stable")
            counts = np.bincount(shard, minlength=shards)
            local = np.empty(len(keys), dtype=np.int64)
            local[order] = np.arange(len(keys)) - np.repeat(np.cumsum(counts) - counts, counts)
            local += seen[shard]
            seen += counts
            numbers = [shard, jump_hash(keys, shards + 1), np.full(len(keys), part, dtype=np.int64), local]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *map(pa.array, numbers)], names=schema.names)

    keyed = rows.select(F.xxhash64(key).alias("_key"), *(F.col(f"`{c}`") for c in rows.columns))
    placed = materialize(keyed.mapInArrow(number, schema), "shards")
    counts = placed.groupBy("shard", "_part").count()
    earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("shard", "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    return (
        placed.join(before, ["shard", "_part"])
        .withColumn("slot", F.col("_before") + F.col("_local"))
        .select(*(F.col(f"`{c}`") for c in rows.columns), "shard", "grown_shard", "slot")
    )
