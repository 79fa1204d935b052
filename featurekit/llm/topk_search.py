"""Exact top-k search by inner product, with cover trees over queries and data."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurekit.llm.tables import materialize

#: Vectors of one tree, and how many of them make a leaf.
BLOCK_ROWS, LEAF_ROWS = 4_096, 48
#: Data trees that one task compares with a block of queries when both are shuffled.
TASK_TREES = 16
#: A child covers at most this share of its parent's radius.
_SHRINK = 0.75
#: A node is split if one ball for this many vectors covers it. Directions without clusters stay whole.
_BALL_ROWS = 16
#: Queries compared at once, and query blocks whose results a task holds.
_ASKED_ROWS, _HELD_BLOCKS = 256, 8


class CoverTree:
    """Vectors ordered so that each node is a range whose first vector is its centre.

    ``nodes`` has a row ``start, end, radius, next`` per node, parents first. The
    children of a node follow it; ``next`` is the row after its last descendant.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, nodes: np.ndarray):
        self.ids, self.vectors, self.norms = ids, vectors, np.sqrt((vectors * vectors).sum(axis=1))
        self.nodes = [(int(start), int(end), radius, int(after)) for start, end, radius, after in nodes.tolist()]

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> CoverTree:
        order, nodes = np.arange(len(ids)), []
        squares = (vectors * vectors).sum(axis=1)

        def away(rows: np.ndarray, centre: int) -> np.ndarray:
            return np.sqrt(np.maximum(squares[rows] + squares[centre] - 2 * (vectors[rows] @ vectors[centre]), 0))

        def add(start: int, end: int) -> None:
            rows = order[start:end].copy()
            nearest = away(rows, rows[0])
            radius, at = float(nearest.max()), len(nodes)
            nodes.append([start, end, radius, at + 1])
            if len(rows) <= LEAF_ROWS or radius == 0:
                return
            # Cover the node with balls: the vector farthest from all centres starts the next one.
            parts, count, most = np.zeros(len(rows), dtype=np.int64), 1, len(rows) // _BALL_ROWS + 2
            while nearest.max() > radius * _SHRINK and count <= most:
                new = away(rows, rows[np.argmax(nearest)])
                parts[new < nearest] = count
                nearest = np.minimum(nearest, new)
                count += 1
            if count <= most:
                order[start:end] = rows[np.lexsort((nearest, parts))]
                edges = np.r_[0, np.cumsum(np.bincount(parts, minlength=count))] + start
                for low, high in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                    if high > low:
                        add(low, high)
                nodes[at][3] = len(nodes)

        if len(ids):
            add(0, len(ids))
        return cls(ids[order], vectors[order], np.array(nodes, dtype=np.float64).reshape(-1, 4))

    def children(self, node: int) -> list[int]:
        found, at, after = [], node + 1, self.nodes[node][3]
        while at < after:
            found.append(at)
            at = self.nodes[at][3]
        return found


class DualSearch:
    """Best ``k`` data vectors of every query of a tree, kept over several data trees."""

    def __init__(self, queries: CoverTree, k: int):
        self.queries, self.k = queries, k
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.found = np.full((len(queries.ids), k), np.iinfo(np.int64).max)

    def search(self, data: CoverTree) -> None:
        if self.queries.nodes and data.nodes:
            self._visit(data, 0, 0)

    def _bound(self, data: CoverTree, q: int, x: int) -> float:
        """No vector of one node scores higher with one of the other."""
        query, _, query_radius, _ = self.queries.nodes[q]
        centre, _, radius, _ = data.nodes[x]
        bound = float(self.queries.vectors[query] @ data.vectors[centre]) + radius * query_radius
        bound += self.queries.norms[query] * radius + data.norms[centre] * query_radius
        return bound + 1e-9 * abs(bound) + 1e-3

    def _visit(self, data: CoverTree, q: int, x: int) -> None:
        start, end, query_radius, _ = self.queries.nodes[q]
        # The worst k-th score of the query group; an equal score may still win by its id.
        if self._bound(data, q, x) < self.scores[start:end, -1].min():
            return
        low, high, radius, _ = data.nodes[x]
        children, query_children = data.children(x), self.queries.children(q)
        if children and (radius >= query_radius or not query_children):
            for child in sorted(children, key=lambda c: -self._bound(data, q, c)):
                self._visit(data, q, child)
        elif query_children:
            for child in query_children:
                self._visit(data, child, x)
        else:
            for at in range(start, end, _ASKED_ROWS):
                self._compare(slice(at, min(end, at + _ASKED_ROWS)), data.ids[low:high], data.vectors[low:high])

    def _compare(self, asked: slice, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = self.queries.vectors[asked] @ vectors.T
        scores[self.queries.ids[asked, None] == ids] = -np.inf
        worst, last = self.scores[asked, -1], self.found[asked, -1]
        least = worst
        if len(ids) > self.k and np.isinf(worst).any():
            least = np.maximum(worst, np.partition(scores, -self.k, axis=1)[:, -self.k])
        row, column = np.nonzero(scores >= least[:, None])
        score, name = scores[row, column], ids[column]
        wins = (score > worst[row]) | ((score == worst[row]) & (name < last[row]) & np.isfinite(score))
        row, score, name = row[wins], score[wins], name[wins]
        if len(row):
            # Rank the new ones with those held before.
            changed = np.unique(row)
            row = np.r_[row, np.repeat(changed, self.k)]
            score = np.r_[score, self.scores[asked][changed].ravel()]
            name = np.r_[name, self.found[asked][changed].ravel()]
            order = np.lexsort((name, -score, row))
            heads = np.searchsorted(row[order], changed)
            best = order[heads[:, None] + np.arange(self.k)]
            self.scores[asked][changed] = score[best]
            self.found[asked][changed] = name[best]


def _trees(vectors: DataFrame, width: int, scale: float, label: str) -> DataFrame:
    """``number, ids, vectors, nodes``: a cover tree for each BLOCK_ROWS rows, components turned into whole numbers."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                lists = part.column("vector")
                sizes = np.diff(lists.offsets.to_numpy())
                rows = np.zeros((len(sizes), width))
                rows[np.arange(width) < sizes[:, None]] = np.floor(scale * lists.flatten().to_numpy())
                tree = CoverTree.build(part.column("id").to_numpy(), rows)
                nodes = np.array(tree.nodes, dtype=np.float64)
                columns = [pa.array([x.tobytes()]) for x in (tree.ids, tree.vectors, nodes)]
                yield pa.RecordBatch.from_arrays(columns, names=["ids", "vectors", "nodes"])

    packed = vectors.mapInArrow(pack, "ids binary, vectors binary, nodes binary")
    return materialize(packed.withColumn("number", F.monotonically_increasing_id()), label)


def _read_tree(ids: pa.Scalar, vectors: pa.Scalar, nodes: pa.Scalar) -> CoverTree:
    names = np.frombuffer(ids.as_py(), dtype=np.int64)
    rows = np.frombuffer(vectors.as_py(), dtype=np.float64).reshape(len(names), -1)
    return CoverTree(names, rows, np.frombuffer(nodes.as_py(), dtype=np.float64).reshape(-1, 4))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: float = 1024.0) -> DataFrame:
    """``query_id, rank, vec_id, score`` of each query's ``k`` best rows by inner product.

    ``vectors`` has ``vec_id`` and ``embedding``. Components become
    ``floor(scale * x)``, so scores are whole numbers (exact below 2^53); ties go
    to the smaller id. Queries are the rows that ``is_query`` selects, and all
    rows but those with the query's own id are candidates. A shorter vector
    counts as padded with zeros. Rows whose id or vector is null, empty, or holds
    a null or a non-finite component take no part. Rows that repeat an id are
    candidates of their own; a repeated query is answered once.

    Queries and data are packed into blocks, each block a cover tree that is built
    once. Every query block meets every data block, and a pair of nodes is skipped
    when its radii rule out a score above the group's worst k-th one. Vectors in
    clusters gain by that. Where directions are spread evenly no radius rules
    anything out, and a block pair costs one matrix product.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    usable = usable.select(F.col("vec_id").cast("long").alias("id"), x.alias("vector"), is_query.alias("asked"))
    width, n_asked = usable.agg(F.max(F.size("vector")), F.count_if("asked")).first()
    data = _trees(usable.select("id", "vector"), width or 1, scale, "vectors")
    asked = usable.where("asked").dropDuplicates(["id"]).select("id", "vector")
    queries = _trees(asked.repartition(n_asked // BLOCK_ROWS + 1), width or 1, scale, "queries")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Scores found so far prune the data trees that follow.
        held: dict[int, DualSearch] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                block, *columns = (batch.column(i)[row] for i in range(7))
                block = block.as_py()
                if block not in held:
                    if len(held) == _HELD_BLOCKS:
                        yield _answers(held.pop(next(iter(held))))
                    held[block] = DualSearch(_read_tree(*columns[3:]), k)
                held[block].search(_read_tree(*columns[:3]))
        for state in held.values():
            yield _answers(state)

    # Each block of queries meets the data in groups of trees, so that no task gets all of them.
    blocks = F.array(*(F.lit(row["number"]) for row in queries.select("number").collect())).cast("array<long>")
    groups = data.count() // TASK_TREES + 1
    data = data.select(F.explode(blocks).alias("block"), F.pmod(F.xxhash64("number"), F.lit(groups)).alias("group"), "ids", "vectors", "nodes")
    queries = queries.select(
        F.col("number").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<long>")).alias("group"),
        *(F.col(name).alias(f"query_{name}") for name in ("ids", "vectors", "nodes")),
    )
    met = data.join(queries, ["block", "group"]).drop("group")
    found = met.mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _answers(state: DualSearch) -> pa.RecordBatch:
    real = np.isfinite(state.scores)
    queries = np.broadcast_to(state.queries.ids[:, None], real.shape)[real]
    columns = [queries, state.found[real], state.scores[real].astype(np.int64)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])
