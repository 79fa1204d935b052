"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from featurekit.sources.storage import new_folder


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Later steps then start from the files: nothing is computed twice, and a
    lost executor costs only the tasks it was running.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` less the columns that an operator is about to add under these names."""
    return df.drop(*names)


def whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``column`` so that no key is split between two tables."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        keys = batch.column(column).to_numpy(zero_copy_only=False)
        if held and keys[0] != last:
            yield pa.Table.from_batches(held)
            held = []
        last = keys[-1]
        cut = int(np.argmax(keys == last))
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def pack(values: np.ndarray, heads: np.ndarray) -> pa.Array:
    """Unsigned numbers as one binary for each group, every number in as few bytes as the largest needs.

    ``heads`` holds where each group begins, and the number of values.
    """
    most = int(values.max(initial=0))
    width = next(w for w in (1, 2, 4, 8) if most < 1 << 8 * w)
    data, offsets = values.astype(f"<u{width}"), (heads * width).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(heads) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def unpack(column: pa.ChunkedArray, counts: np.ndarray) -> np.ndarray:
    """The numbers that ``pack`` wrote, as 64-bit ones. ``counts`` holds how many each group has."""
    widths = pc.binary_length(column).to_numpy() // np.maximum(counts, 1)
    values = np.zeros(int(counts.sum()), dtype=np.uint64)
    for width in np.unique(widths[widths > 0]).tolist():
        chosen = widths == width
        data = b"".join(column.filter(pa.array(chosen)).to_pylist())
        values[np.repeat(chosen, counts)] = np.frombuffer(data, dtype=f"<u{width}")
    return values
