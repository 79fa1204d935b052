"""How far the sources of each language differ in the words they use.

Each (language, source) group is a row of word counts over the language's kept terms. Spark deals
the terms out in blocks. In a block every group's counts are the leaves of a binary segment tree,
and trees are hash-consed: equal subtrees are one node, within a group and across groups. Two
groups are compared by walking both trees at once, level by level. Equal node pairs are merged on
the way down with the number of places they stand for, so each is followed and priced once, and
stretches that neither group uses end at their top.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from featurekit.llm.tables import materialize
from featurekit.llm.words import slices, words_of

#: A kept term occurs in at least this many documents of its language.
MIN_DOCUMENTS = 30
#: Added to every count, so that no share is zero. Shares are whole billionths.
PRIOR = 5
#: Terms listed for each group.
TOP_TERMS = 50
#: Counts of one block of terms, and sources that one task compares with as many others.
BLOCK_COUNTS, TILE_SOURCES = 1 << 18, 256
#: Text that a task counts at once, and leaves that it compares at once.
SLICE_BYTES, HELD_LEAVES = 4 << 20, 1 << 19

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += ord("a") - ord("A")


# ---------------------------------------------------------------- counting


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term, by language and source, added up over each slice of texts."""
    for batch in slices(batches, size=SLICE_BYTES):
        words = words_of(batch["text"], letters_only=True)
        inside = np.zeros(len(words.data) + 1, dtype=np.int8)
        inside[words.starts] = 1
        inside[words.ends] -= 1
        letters = _LOWER[words.data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]]
        offsets = np.r_[0, np.cumsum(words.ends - words.starts)].astype(np.int64)
        spelled = pa.LargeStringArray.from_buffers(len(words.starts), pa.py_buffer(offsets), pa.py_buffer(letters))
        coded = spelled.dictionary_encode()
        kinds = max(len(coded.dictionary), 1)
        owners = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
        found, counts = np.unique(owners * kinds + coded.indices.to_numpy(), return_counts=True)
        # From once for each document to once for each group.
        numbers: dict[tuple[str, str], int] = {}
        keys = zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), strict=True)
        group = np.array([numbers.setdefault(key, len(numbers)) for key in keys])
        found, same = np.unique(group[found // kinds] * kinds + found % kinds, return_inverse=True)
        lang, source = (pa.array(names, pa.string()).take(pa.array(found // kinds)) for names in zip(*numbers, strict=True))
        yield pa.record_batch(
            {
                "lang": lang,
                "source": source,
                "term": coded.dictionary.take(pa.array(found % kinds)).cast(pa.string()),
                "count": np.bincount(same, counts, len(found)).astype(np.int64),
                "documents": np.bincount(same, minlength=len(found)),
            }
        )


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, count, lang_count`` of every kept term that a group uses.

    A term is a run of characters other than ASCII digits, signs and blanks, with A-Z lower-cased.
    ``lang_count`` holds its occurrences in the whole language.
    """
    found = docs.mapInArrow(_count_terms, "lang string, source string, term string, count long, documents long")
    # Dealt by language and term, one exchange serves the sums of groups and those of languages.
    dealt = found.repartition("lang", "term").groupBy("lang", "term", "source")
    summed = dealt.agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    language = Window.partitionBy("lang", "term")
    whole = summed.select(
        "lang", "source", "term", "count",
        F.sum("count").over(language).alias("lang_count"), F.sum("documents").over(language).alias("documents"),
    )
    return whole.where(F.col("documents") >= MIN_DOCUMENTS).drop("documents")


def group_totals(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Every group of ``docs``, also one without terms, with what shares need.

    ``total`` and ``lang_total`` are the occurrences of kept terms in the group and its language,
    ``terms`` the number of these terms, ``entries`` and ``sources`` the sizes of the language's work.
    """
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"), F.count("term").alias("entries"))
    terms = counts.groupBy("lang", "term").agg(F.lit(1).alias("one")).groupBy("lang").agg(F.count("one").alias("terms"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
    languages = groups.groupBy("lang").agg(
        F.sum("total").alias("lang_total"), F.sum("entries").alias("entries"), F.count(F.lit(1)).alias("sources")
    )
    return groups.drop("entries").join(languages.join(terms, "lang", "left"), "lang").fillna(0)


def shares(counts: np.ndarray, totals: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * (count + PRIOR) / (total + PRIOR * terms)) in whole numbers; 0 without terms."""
    whole = np.maximum(totals + PRIOR * terms, 1)
    share, rest = np.divmod(counts + PRIOR, whole)
    for _ in range(3):  # three digits at a time stay within 64 bits
        digits, rest = np.divmod(rest * 1000, whole)
        share = share * 1000 + digits
    return np.where(terms > 0, share + 1, 0)


@F.arrow_udf(LongType())
def share_of(count: pa.Array, total: pa.Array, terms: pa.Array) -> pa.Array:
    return pa.array(shares(count.to_numpy(), total.to_numpy(), terms.to_numpy()))


# --------------------------------------------------------------- comparing


class SegmentForest:
    """Hash-consed segment trees over the same places, one for each group.

    ``levels[h]`` holds the left and right child of every node of height h + 1. Node 0 of each height
    is the subtree without any count. Leaves are numbered like ``counts``, their distinct values.
    """

    def __init__(self, groups: np.ndarray, places: np.ndarray, counts: np.ndarray, size: int):
        order = np.lexsort((places, groups))
        groups, places = groups[order], places[order]
        self.counts, nodes = np.unique(np.r_[0, counts[order]], return_inverse=True)
        nodes, self.levels = nodes[1:], []
        while places.max(initial=0) > 0:
            first = np.r_[True, (groups[1:] != groups[:-1]) | (places[1:] >> 1 != places[:-1] >> 1)]
            children = np.zeros((int(first.sum()), 2), dtype=np.int64)
            children[np.cumsum(first) - 1, places & 1] = nodes
            kinds, nodes = np.unique(np.r_[[[0, 0]], children], axis=0, return_inverse=True)
            self.levels.append(kinds)
            groups, places, nodes = groups[first], places[first] >> 1, nodes.reshape(-1)[1:]
        self.roots = np.zeros(size, dtype=np.int64)
        self.roots[groups] = nodes

    def leaf_pairs(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
        """The distinct pairs of counts at the same place, for each pair of groups ``a[i], b[i]``.

        Returns i, both counts and the number of places. Places that neither group uses are left out.
        """
        pair, left, right, times = np.arange(len(a)), self.roots[a], self.roots[b], np.ones(len(a), dtype=np.int64)
        for kinds in [*reversed(self.levels), None]:
            used = (left > 0) | (right > 0)
            pair, left, right, times = pair[used], left[used], right[used], times[used]
            if kinds is None:
                return pair, self.counts[left], self.counts[right], times
            below = len(kinds) * 2 + 1  # children are at most twice as many as their parents, and node 0
            key = ((np.tile(pair, 2) * below + kinds[left].T.reshape(-1)) * below) + kinds[right].T.reshape(-1)
            key, same = np.unique(key, return_inverse=True)
            times = np.bincount(same, np.tile(times, 2), len(key)).astype(np.int64)
            pair, left, right = key // below // below, key // below % below, key % below


def _compare_block(block: pa.Table) -> pa.Table:
    """What one block of terms adds to the difference of every pair of its sources.

    Rows without a term introduce the sources. ``idle`` is the difference at a term that neither
    source uses; ``extra`` is what the terms in use add to it.
    """
    known = block.filter(block["term"].is_null()).sort_by("source")
    used = block.filter(block["term"].is_valid())
    coded = used["term"].combine_chunks().dictionary_encode()
    # Terms are placed by frequency: those that few sources use lie side by side, in equal subtrees.
    codes, frequency = coded.indices.to_numpy(), np.zeros(len(coded.dictionary), dtype=np.int64)
    frequency[codes] = used["lang_count"].to_numpy()
    place = np.empty_like(frequency)
    place[np.argsort(-frequency, kind="stable")] = np.arange(len(place))
    group = pc.index_in(used["source"], known["source"].combine_chunks()).to_numpy()
    forest = SegmentForest(group, place[codes], used["count"].to_numpy(), len(known))
    tile, total, terms = (known[name].to_numpy() for name in ("tile", "total", "terms"))
    a, b = np.triu_indices(len(known), 1)
    # Two tiles meet to compare across; a tile that meets itself compares all its sources.
    if block["low"][0] != block["high"][0]:
        across = tile[a] != tile[b]
        a, b = a[across], b[across]
    zero = shares(np.zeros_like(total), total, terms)
    idle, extra = np.abs(zero[a] - zero[b]), np.zeros(len(a), dtype=np.int64)
    leaves = np.bincount(group, minlength=len(known))
    turns = np.cumsum(leaves[a] + leaves[b]) // HELD_LEAVES
    for turn in np.unique(turns):
        now = np.flatnonzero(turns == turn)
        pair, left, right, times = forest.leaf_pairs(a[now], b[now])
        pair = now[pair]
        price = np.abs(shares(left, total[a[pair]], terms[a[pair]]) - shares(right, total[b[pair]], terms[b[pair]]))
        np.add.at(extra, pair, (price - idle[pair]) * times)
    names, lang = known["source"], pa.repeat(block["lang"][0], len(a))
    return pa.table([lang, names.take(pa.array(a)), names.take(pa.array(b)), idle, extra], ["lang", "source", "item", "idle", "extra"])


def source_differences(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value``: the summed difference of shares, for every two sources of a language."""
    blocks = F.greatest(F.ceil(F.col("entries") / BLOCK_COUNTS), F.lit(1)).cast("int")
    tiles = F.ceil(F.col("sources") / TILE_SOURCES).cast("int")
    dealt = groups.select(
        "lang", "source", "total", "terms", blocks.alias("blocks"), tiles.alias("tiles"),
        F.pmod(F.xxhash64("source"), tiles).cast("int").alias("tile"),
    )
    # Each source goes to its own tile's meeting with every tile of the language, itself included.
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    met = met.withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")})
    place = ["lang", "block", "low", "high", "tile", "source"]
    known = met.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    used = counts.join(met.drop("total", "terms"), ["lang", "source"])
    used = used.withColumn("block", F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int"))
    rows = used.select(*place, "term", "count", "lang_count").unionByName(
        known.select(*place, "total", "terms"), allowMissingColumns=True
    )
    parts = rows.groupBy("lang", "block", "low", "high").applyInArrow(
        _compare_block, "lang string, source string, item string, idle long, extra long"
    )
    pairs = parts.groupBy("lang", "source", "item").agg(F.max("idle").alias("idle"), F.sum("extra").alias("extra"))
    terms = groups.select("lang", "terms").distinct()
    value = (F.col("idle") * F.col("terms") + F.col("extra")).alias("value")
    one_way = pairs.join(terms, "lang").select("lang", "source", "item", value)
    return one_way.union(one_way.select("lang", "item", "source", "value"))


def leading_terms(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value``: the terms a group uses more than its language, and by how much."""
    shared = counts.join(groups, ["lang", "source"])
    gain = share_of("count", "total", "terms") - share_of("lang_count", "lang_total", "terms")
    return shared.select("lang", "source", F.col("term").alias("item"), gain.alias("value")).where("value > 0")


def audit(docs: DataFrame) -> DataFrame:
    """Rank, for every group, all other sources of its language and its TOP_TERMS leading terms.

    Returns ``lang, source, part, item, value, rank`` with part ``pair`` or ``term``; ties go to the
    smaller item. Null texts, languages and sources count as empty ones, and other columns are not
    read. Where a language keeps no terms, all its sources differ by 0.
    """
    docs = docs.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("text", "lang", "source")])
    counts = materialize(term_counts(docs), "term-counts")
    groups = materialize(group_totals(docs, counts), "group-totals")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    terms = ranked(leading_terms(counts, groups), "term").where(F.col("rank") <= TOP_TERMS)
    return ranked(source_differences(counts, groups), "pair").union(terms)


#: The same result in DuckDB SQL, over the table ``documents``.
AUDIT_SQL = f"""
WITH docs AS (
  SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents),
found AS (
  SELECT id, lang, source, unnest(regexp_extract_all(text, '[^\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+')) AS term FROM docs),
kept AS (
  SELECT lang, term, count(*)::HUGEINT AS lang_count FROM found
  GROUP BY ALL HAVING count(DISTINCT id) >= {MIN_DOCUMENTS}),
used AS (SELECT lang, source, term, count(*)::HUGEINT AS n FROM found SEMI JOIN kept USING (lang, term) GROUP BY ALL),
groups AS (SELECT DISTINCT lang, source FROM docs),
sizes AS (SELECT lang, count(*) AS terms, sum(lang_count) AS lang_total FROM kept GROUP BY lang),
totals AS (SELECT lang, source, sum(n) AS total FROM used GROUP BY ALL),
shares AS (
  SELECT g.lang, g.source, term, coalesce(n, 0) AS n,
         1 + 1000000000 * (coalesce(n, 0) + {PRIOR}) // (coalesce(total, 0) + {PRIOR} * terms) AS p,
         1 + 1000000000 * (lang_count + {PRIOR}) // (lang_total + {PRIOR} * terms) AS q
  FROM groups g JOIN kept USING (lang) JOIN sizes USING (lang)
  LEFT JOIN used USING (lang, source, term) LEFT JOIN totals USING (lang, source)),
differences AS (
  SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
  FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
ranked AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN differences d ON d.lang = a.lang AND d.source = a.source AND d.item = b.source
  UNION ALL SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM ranked QUALIFY part = 'pair' OR rank <= {TOP_TERMS}"""
