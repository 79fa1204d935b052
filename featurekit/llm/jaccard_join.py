"""Near duplicates by word shingles: an exact Jaccard join over parity sketches.

Every text is a set of hashed shingles. A parity sketch has a bit per hash slot,
flipped once by each shingle that falls there, so two sketches differ in at most
as many bits as the sets differ in shingles. For a Jaccard index of at least t,
sets of sizes a and b differ in at most (a + b)(1 - t)/(1 + t) shingles. Cut into
more parts than that, two such sketches must agree in some part: joining on the
parts finds every pair. Narrow sketches then discard most pairs that agree by
chance. They fill up for long texts, whose pairs also pass sketches as wide as
the sets need. The sets themselves decide about the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from featurekit.llm.components import connected_components
from featurekit.llm.tables import materialize, whole_groups
from featurekit.llm.words import mix, run_hashes, slices, word_hashes, words_of

#: Ratio between the largest and the smallest set size of a band.
_BAND = 1.6
#: Members of a group that one task compares with each other; larger groups are cut into blocks.
GROUP_ROWS = 8_192
#: Documents whose ids are sent to all tasks; beyond it they are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
#: Width of the sketches that travel with every group; those of larger sets are partly full.
_SKETCH_BITS = 2_048


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingle hashes in ascending order.

    A-Z count as a-z. A text of fewer than ``length`` words has its whole word
    sequence as its one shingle; without words it has none.
    """
    words = words_of(texts)
    hashes = word_hashes(words, fold_case=True)
    runs = run_hashes(hashes, length)
    for start, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if end - start >= length:
            yield np.unique(runs[start : end - length + 1])
        else:
            yield run_hashes(hashes[start:end], end - start) if end > start else runs[:0]


class Families:
    """Which sets can be similar by size, and how many parts their sketches are cut into."""

    def __init__(self, similarity: Fraction):
        self.spread = (1 - similarity) / (1 + similarity)
        self.similarity = similarity
        self._known: dict[int, list[tuple[int, int, int]]] = {}

    def of(self, size: int) -> list[tuple[int, int, int]]:
        """``(family, most differing shingles, parts)`` of the families a set belongs to.

        A band's family joins sets of that band. A border's family joins sets
        just below the border with sets just above it.
        """
        if size in self._known:
            return self._known[size]
        low, found = 1, []
        while True:
            high = max(low + 1, int(low * _BAND))
            if low <= size < high:
                found.append((2 * low, int(self.spread * 2 * (high - 1))))
            # The largest partner of a set below the border, and the smallest that it can have.
            partner = int((high - 1) / self.similarity)
            if high * self.similarity <= size <= partner:
                found.append((2 * high + 1, int(self.spread * (high - 1 + partner))))
            if high * self.similarity > size:
                # Without a difference to allow, only equal sets are similar, and those are one node.
                self._known[size] = [(family, most, most + most // 6 + 2) for family, most in found if most]
                return self._known[size]
            low = high

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Join keys of a set: one for each part of its sketch that holds a shingle.

        A part is named by the XOR of its shingles, a sketch so wide that it has a
        slot for each. Were most parts empty, differences could cover all others;
        such a set also shows its empty parts, and meets its like there.
        """
        found = []
        for family, most, parts in self.of(len(hashes)):
            part = ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            heads = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
            value = np.zeros(parts, dtype=np.uint64)
            value[part[heads]] = np.bitwise_xor.reduceat(hashes, heads)
            keys = mix(value ^ mix(np.arange(parts, dtype=np.uint64) + np.uint64(family << 24)))
            found.append(keys[part[heads]] if len(heads) > most else keys)
        return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)


def parity_sketch(hashes: np.ndarray, widest: int | None = _SKETCH_BITS) -> bytes:
    """A bit per slot, set if an odd number of shingles falls there; at least two slots for each, up to ``widest``."""
    bits = max(64, 1 << (2 * len(hashes) - 1).bit_length())
    bits = bits if widest is None else min(widest, bits)
    odd = np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool), bitorder="little").tobytes()


def _stack(sketches: list[bytes]) -> np.ndarray:
    """Sketches as rows of 64-bit words; wider ones are folded, which keeps their bound."""
    width = min(map(len, sketches)) // 8
    rows = np.empty((len(sketches), width), dtype=np.uint64)
    for i, sketch in enumerate(sketches):
        row = np.frombuffer(sketch, dtype=np.uint64)
        while len(row) > width:
            row = row[: len(row) // 2] ^ row[len(row) // 2 :]
        rows[i] = row
    return rows


def _forest(sketches: np.ndarray, sizes: np.ndarray, spread: float) -> Iterator[tuple[int, int]]:
    """Edges that span the graph of pairs which the sketches allow, closest pairs first (Prim)."""
    left = np.arange(1, len(sizes))
    best = np.full(len(left), np.inf)
    link = np.zeros(len(left), dtype=np.int64)
    at = 0
    while len(left):
        apart = np.bitwise_count(sketches[left] ^ sketches[at]).sum(axis=1, dtype=np.int64)
        share = apart / (spread * (sizes[left] + sizes[at]))
        closer = (share <= 1.0 + 1e-9) & (share < best)
        best[closer], link[closer] = share[closer], at
        pick = int(np.argmin(best))
        if best[pick] < np.inf:
            yield int(link[pick]), int(left[pick])
        at = int(left[pick])
        left, best, link = np.delete(left, pick), np.delete(best, pick), np.delete(link, pick)


def _across(sketches: np.ndarray, sizes: np.ndarray, spread: float, labels: np.ndarray) -> Iterator[tuple[int, int]]:
    """All pairs which the sketches allow between different components."""
    for at in range(len(sizes) - 1):
        rest = at + 1 + np.flatnonzero(labels[at + 1 :] != labels[at])
        apart = np.bitwise_count(sketches[rest] ^ sketches[at]).sum(axis=1, dtype=np.int64)
        for other in rest[apart <= spread * (sizes[rest] + sizes[at]) + 1e-9].tolist():
            yield at, other


def _shared_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows ``key, node`` in that order, the distinct ones whose key has other nodes too.

    Two similar sets share most of their keys. A group's key is therefore replaced
    by a name of its members, and groups with the same members become one. A group
    of more than GROUP_ROWS members keeps its key and is passed on as it comes.
    """
    key, node, passing = np.zeros(0, np.int64), np.zeros(0, np.int64), False
    for batch in chain(batches, [None]):
        if batch is not None:
            key = np.r_[key, batch.column(0).to_numpy()]
            node = np.r_[node, batch.column(1).to_numpy()]
            fresh = np.r_[True, (key[1:] != key[:-1]) | (node[1:] != node[:-1])][: len(key)]
            key, node = key[fresh], node[fresh]
        cut = len(key) if batch is None else int(np.searchsorted(key, key[-1])) if len(key) else 0
        if cut:
            heads = np.flatnonzero(np.r_[True, key[1:cut] != key[: cut - 1]])
            counts = np.diff(np.r_[heads, cut])
            names = mix(np.add.reduceat(mix(node[:cut].view(np.uint64)), heads) ^ counts.astype(np.uint64)).view(np.int64)
            if passing:
                names[0], counts[0], passing = key[0], counts[0] + 1, False
            several = np.repeat(counts > 1, np.diff(np.r_[heads, cut]))
            names = np.repeat(names, np.diff(np.r_[heads, cut]))
            yield pa.RecordBatch.from_arrays([pa.array(names[several]), pa.array(node[:cut][several])], names=["key", "node"])
            key, node = key[cut:], node[cut:]
        if len(key) > GROUP_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(key[:-1]), pa.array(node[:-1])], names=["key", "node"])
            key, node, passing = key[-1:], node[-1:], True


def _set_name(hashes: np.ndarray) -> int:
    """A 64-bit name of a set, whatever the order it is listed in."""
    return int(mix(mix(hashes).sum(keepdims=True) ^ np.uint64(len(hashes))).view(np.int64)[0])


def _hash_lists(sets: list[np.ndarray]) -> list[pa.Array]:
    offsets = np.cumsum([0, *map(len, sets)], dtype=np.int32)
    values = np.concatenate(sets).view(np.int64) if sets else np.zeros(0, np.int64)
    return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))]


def _wide_sketches(sets: list[np.ndarray]) -> list[pa.Array]:
    return [pa.array([len(s) for s in sets], pa.int64()), pa.array([parity_sketch(s, None) for s in sets], pa.binary())]


class JaccardJoin:
    """Finds the groups of texts linked by a Jaccard index of at least ``similarity``."""

    def __init__(self, shingle: int = 5, similarity: Fraction = Fraction(4, 5)):
        self.shingle = shingle
        self.similarity = similarity
        self.families = Families(similarity)

    def label(self, docs: DataFrame) -> DataFrame:
        """One row per document: ``doc_id, n_shingles, component_id``.

        ``component_id`` is the smallest ``doc_id`` that links lead to, itself
        included. Documents without words have no shingles and stand alone, and
        so do those with null texts. Equal sets are one node of the graph, so a
        group of copies costs as much as one document. Null ids never name a
        group unless it holds no other.
        """
        texts = docs.select("doc_id", "text")
        described = materialize(texts.mapInArrow(self._describe, self._described(texts)), "shingles")
        nodes = described.where("node is not null").groupBy("node")
        nodes = nodes.agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("size"), F.max("sketch").alias("sketch"))

        keys = texts.select("text").mapInArrow(self._keys, "key long, node long")
        shared = keys.repartition("key").sortWithinPartitions("key", "node").mapInArrow(_shared_groups, keys.schema)
        shared = shared.distinct()
        members = materialize(self._in_blocks(materialize(shared, "keys")).join(nodes.drop("doc_id"), "node"), "members")

        pairs = materialize(self._pairs(members), "pairs")
        links = self._links(texts, pairs, nodes)
        found = connected_components(links)

        # A pair that spans a group may have failed where another one holds. Test all others across such cuts.
        labels = found.withColumnRenamed("node", "member")
        labelled = members.select("key", "node").join(labels, F.col("node") == F.col("member"), "left")
        component = F.coalesce("component", "node")
        cut = labelled.groupBy("key").agg(F.count("*").alias("n"), F.min(component).alias("l"), F.max(component).alias("h"))
        open_groups = materialize(members.join(cut.where("n > 2 and l < h").select("key"), "key"), "members")
        open_groups = open_groups.join(found, "node", "left").withColumn("component", component)
        rest = self._pairs(open_groups).join(pairs, ["a", "b"], "left_anti")
        rest = materialize(rest, "pairs")
        if not rest.isEmpty():
            found = connected_components(links.union(self._links(texts, rest, nodes)))

        placed = described.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
        lowest = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("lowest"))
        return placed.join(lowest, "component", "left").select(
            "doc_id", "n_shingles", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("lowest")).alias("component_id")
        )

    def _described(self, texts: DataFrame) -> StructType:
        added = [StructField("n_shingles", LongType()), StructField("node", LongType()), StructField("sketch", BinaryType())]
        return StructType([texts.schema["doc_id"], *added])

    def _describe(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = list(shingle_sets(batch.column("text"), self.shingle))
            columns = [
                batch.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_set_name(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([parity_sketch(s) if len(s) else None for s in sets], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "node", "sketch"])

    def _keys(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches):
            keys, nodes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for hashes in shingle_sets(batch.column("text"), self.shingle):
                node = _set_name(hashes)
                if node not in seen:
                    keys.append(self.families.keys(hashes))
                    nodes.append(np.full(len(keys[-1]), node))
                    seen.add(node)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(nodes))], names=["key", "node"]
            )
            if len(seen) > 100_000:
                seen.clear()

    def _in_blocks(self, shared: DataFrame) -> DataFrame:
        """Cut groups too large for one task into blocks; each two blocks of a group make a group."""
        large = shared.groupBy("key").count().where(F.col("count") > GROUP_ROWS)
        blocks = F.coalesce(F.ceil(F.col("count") / GROUP_ROWS), F.lit(1)).cast("int")
        dealt = shared.join(large, "key", "left").withColumn("blocks", blocks)
        own, other = F.pmod(F.xxhash64("node"), "blocks"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        dealt = dealt.select("key", "node", own.alias("own"), other.alias("other"))
        return dealt.select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("key"), "node")

    def _pairs(self, members: DataFrame) -> DataFrame:
        """Distinct pairs ``a < b`` to verify, by the sketches of each group's members."""
        spread = float(self.families.spread)
        across = "component" in members.columns

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in whole_groups(batches, "key"):
                key, node, size = (table.column(c).to_numpy() for c in ("key", "node", "size"))
                label = table.column("component").to_numpy() if across else None
                sketch = table.column("sketch").to_pylist()
                heads = np.flatnonzero(np.r_[True, key[1:] != key[:-1], True])
                found = []
                for start, end in zip(heads[:-1].tolist(), heads[1:].tolist(), strict=True):
                    rows, sizes = _stack(sketch[start:end]), size[start:end]
                    edges = _across(rows, sizes, spread, label[start:end]) if across else _forest(rows, sizes, spread)
                    found += [(start + i, start + j) for i, j in edges]
                ends = node[np.array(found, dtype=np.int64).reshape(-1, 2)]
                ends.sort(axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

        grouped = members.repartition("key").sortWithinPartitions("key")
        return grouped.mapInArrow(compare, "a long, b long").distinct()

    def _links(self, texts: DataFrame, pairs: DataFrame, nodes: DataFrame) -> DataFrame:
        """The pairs whose sets are similar enough."""
        long = nodes.where(F.col("size") > _SKETCH_BITS // 2)
        sketches = self._read(texts, pairs, long, "size long, sketch binary", _wide_sketches)
        left = sketches.select(F.col("node").alias("a"), F.col("size").alias("m"), F.col("sketch").alias("x"))
        right = sketches.select(F.col("node").alias("b"), F.col("size").alias("n"), F.col("sketch").alias("y"))
        both = pairs.join(left, "a", "left").join(right, "b", "left").select("a", "b", "m", "n", "x", "y")
        near = materialize(both.mapInArrow(self._sieve, "a long, b long"), "near-pairs")
        return self._similar(near, self._read(texts, near, nodes, "hashes array<long>", _hash_lists))

    def _sieve(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Drop pairs of large sets whose wide sketches differ too much."""
        spread = float(self.families.spread)
        for batch in batches:
            keep = np.ones(batch.num_rows, dtype=bool)
            for i in np.flatnonzero(pc.and_(batch.column("x").is_valid(), batch.column("y").is_valid()).to_numpy(False)):
                one, other = _stack([batch.column("x")[i].as_py(), batch.column("y")[i].as_py()])
                most = spread * (batch.column("m")[i].as_py() + batch.column("n")[i].as_py())
                keep[i] = np.bitwise_count(one ^ other).sum(dtype=np.int64) <= most + 1e-6
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    def _read(self, texts: DataFrame, pairs: DataFrame, nodes: DataFrame, fields: str, describe) -> DataFrame:
        """``node`` and what ``describe`` makes of its set, for every one of ``nodes`` in ``pairs``, from one document's text."""
        asked = pairs.select(F.col("a").alias("node")).union(pairs.select(F.col("b").alias("node"))).distinct()
        ids = materialize(asked.join(nodes, "node").select("doc_id").distinct(), "asked")
        few = ids.count() <= BROADCAST_ROWS
        ids = ids.withColumnRenamed("doc_id", "asked_id")
        # A set may be held by rows with null ids alone.
        chosen = texts.join(F.broadcast(ids) if few else ids, F.col("doc_id").eqNullSafe(F.col("asked_id")), "left_semi")
        names = ["node", *(f.split()[0] for f in fields.split(", "))]

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                sets = [s for s in shingle_sets(batch.column("text"), self.shingle) if len(s)]
                yield pa.RecordBatch.from_arrays([pa.array([_set_name(s) for s in sets], pa.int64()), *describe(sets)], names=names)

        return materialize(chosen.mapInArrow(read, f"node long, {fields}"), "sets").dropDuplicates(["node"])

    def _similar(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """The pairs that are similar enough by the sets themselves."""
        left = sets.select(F.col("node").alias("a"), F.col("hashes").alias("x"))
        right = sets.select(F.col("node").alias("b"), F.col("hashes").alias("y"))
        common = F.size(F.array_intersect("x", "y")).cast("long")
        both = pairs.join(left, "a").join(right, "b").select("a", "b", common.alias("n"), (F.size("x") + F.size("y")).alias("all"))
        share = self.similarity
        return materialize(both.where(F.col("n") * share.denominator >= (F.col("all") - F.col("n")) * share.numerator).select("a", "b"), "links")
