"""Near-duplicate lines: an exact set-similarity join with rarity-ordered prefixes.

A line is the set of its words. Words are put in one order for all lines, rare
ones first. Two sets with a Jaccard index of at least t then share a word among
the first few of each, and the places of that word bound how much more they can
have in common. Parity sketches drop most of the other pairs, and the sets
themselves decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featurekit.llm.tables import materialize, pack, unpack, whole_groups
from featurekit.llm.words import mix, slices, word_hashes, words_of

#: So many of the most frequent words are ordered by their counts.
FREQUENT_WORDS = 65_536
#: Rows that are sent to all tasks; larger tables are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
#: Words are dealt into so many groups, which are compared one by one.
WORD_GROUPS = 2048
_SKETCH_WORDS = 2
#: Lines of up to so many words are compared by the two halves of their sketch folded into one.
_SMALL_LINE = 64
#: So many candidates of a line are noted under each word, unless the closest is hardly apart.
_NOTED = 24
_PACKED = ("word", "name", "doc", "line", "size", "place", "low", "high", "tag")
_FOUND = ["later", "later_doc", "earlier", "earlier_doc", "tied", "apart", "more", "tag", "line"]
_PAIR = ("later", "later_doc", "earlier", "earlier_doc", "tied")


class Asked(NamedTuple):
    """Lines to compare with all earlier ones; without names, every line is."""

    names: np.ndarray | None  # in ascending order
    words: np.ndarray | None  # the words at their start, in ascending order


class Lines(NamedTuple):
    """The lines of several texts that hold words."""

    text: np.ndarray  # index of each line's text
    number: np.ndarray  # its number there, from 0, blank lines included
    name: np.ndarray  # a 64-bit name of its word set
    heads: np.ndarray  # where its distinct words begin; one more entry closes the last line
    words: np.ndarray  # the distinct words' hashes, in ascending order per line


def lines_of(texts: pa.Array) -> Lines:
    words = words_of(texts)
    hashes = word_hashes(words)
    breaks = np.flatnonzero(words.data == ord("\n"))
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    number = np.searchsorted(breaks, words.starts) - np.searchsorted(breaks, words.offsets)[text]
    line = np.cumsum(np.r_[True, (text[1:] != text[:-1]) | (number[1:] != number[:-1])][: len(text)])
    # Sorting by the line and the first bits of the hash is several times faster, and nearly always enough.
    bits = max(1, int(line.max(initial=0)).bit_length())
    keys = (line.astype(np.uint64) << np.uint64(64 - bits)) | (hashes >> np.uint64(bits))
    order = np.argsort(keys)
    if ((keys[order][1:] == keys[order][:-1]) & (hashes[order][1:] != hashes[order][:-1])).any():
        order = np.lexsort((hashes, line))
    hashes, line, text, number = hashes[order], line[order], text[order], number[order]
    fresh = np.r_[True, (hashes[1:] != hashes[:-1]) | (line[1:] != line[:-1])][: len(text)]
    hashes, line, text, number = hashes[fresh], line[fresh], text[fresh], number[fresh]
    heads = np.flatnonzero(np.r_[True, line[1:] != line[:-1]][: len(line)])
    sizes = np.diff(np.r_[heads, len(line)]).astype(np.uint64)
    sums = np.add.reduceat(mix(hashes), heads) if len(heads) else hashes
    return Lines(text[heads], number[heads], mix(sums ^ sizes).view(np.int64), np.r_[heads, len(line)], hashes)


def _sketches(lines: Lines) -> np.ndarray:
    """A row of 64-bit words per line: a bit per hash slot, flipped by each word in it."""
    slot = lines.words & np.uint64(64 * _SKETCH_WORDS - 1)
    bit = np.uint64(1) << (slot & np.uint64(63))
    parts = [np.where(slot >> np.uint64(6) == k, bit, np.uint64(0)) for k in range(_SKETCH_WORDS)]
    return np.stack([np.bitwise_xor.reduceat(p, lines.heads[:-1]) for p in parts], axis=1)


class LineDedup:
    """Removes lines whose words are nearly those of an earlier line."""

    def __init__(self, similarity: Fraction = Fraction(4, 5)):
        self.similarity = similarity

    def clean(self, docs: DataFrame) -> DataFrame:
        """One row per document: ``doc_id, n_lines, n_removed, text``.

        A line goes if the Jaccard index of its word set with that of any earlier
        line is at least ``similarity``. Earlier means a smaller ``doc_id``, or a
        smaller line number in the same document. Lines are judged on the input,
        and blank ones stay. A null text has no lines. Documents with null ids are
        left as they are; rows that share an id count as one place.
        """
        texts = docs.select("doc_id", F.hash("text").alias("tag"), "text")
        known = texts.where("doc_id is not null")
        frequent = self._frequent(known)

        # Lines that repeat an earlier one come without a partner, the others with earlier lines that may be similar.
        found = materialize(self._pairs(known, frequent), "pairs")
        pairs = found.where("earlier is not null")
        # The closest earlier line settles most lines.
        best = F.min(F.struct("apart", "earlier", "earlier_doc", "tied")).alias("best")
        closest = pairs.groupBy("later", "later_doc").agg(best, F.max("more").alias("more"), F.count_distinct("earlier").alias("n"))
        closest = materialize(closest.select("later", "later_doc", "best.*", "more", "n"), "closest")
        near = self._similar(known, closest)
        rest = closest.where("n > 1 or more").select("later", "later_doc", "more").join(near, "later", "left_anti")
        rest = materialize(rest, "unsettled")
        if not rest.isEmpty():
            others = pairs.join(_sent(rest.select("later")), "later", "left_semi").select(*_PAIR).distinct()
            near = near.union(self._similar(known, materialize(others, "pairs")))
            # Few lines have more candidates than were noted, and none that is similar.
            rest = materialize(rest.where("more").join(near, "later", "left_anti"), "unsettled")
            if not rest.isEmpty():
                asked = Asked(None, None)
                if rest.count() <= BROADCAST_ROWS:
                    names = np.sort(rest.toArrow().column("later").to_numpy())
                    holders = known.join(F.broadcast(rest.select(F.col("later_doc").alias("doc_id"))), "doc_id", "left_semi")
                    asked = Asked(names, self._words_of(holders, frequent, names))
                others = self._pairs(known, frequent, asked).where("earlier is not null").select(*_PAIR).distinct()
                near = near.union(self._similar(known, materialize(others, "pairs")))

        repeats = found.where("earlier is null").select(F.col("later_doc").alias("doc_id"), "tag", "line")
        removed = repeats.union(near.select("doc_id", "tag", "line")).groupBy("doc_id", "tag").agg(F.collect_set("line").alias("lines"))
        removed = materialize(removed, "removed-lines")
        schema = StructType([texts.schema["doc_id"]]).add("n_lines", "long").add("n_removed", "long").add("text", "string")
        return texts.join(_sent(removed), ["doc_id", "tag"], "left").select("doc_id", "text", "lines").mapInArrow(_without, schema)

    def _frequent(self, texts: DataFrame) -> np.ndarray:
        """The FREQUENT_WORDS most frequent words, from rare to frequent."""

        def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, n = [], 0
            for batch in slices(batches):
                held.append(np.unique(word_hashes(words_of(batch.column("text"))), return_counts=True))
                n += len(held[-1][0])
                if n > 1_000_000:
                    yield _tallied(held)
                    held, n = [], 0
            if held:
                yield _tallied(held)

        counts = texts.select("text").mapInArrow(tally, "word long, uses long").groupBy("word").agg(F.sum("uses").alias("uses"))
        table = counts.orderBy(F.desc("uses"), "word").limit(FREQUENT_WORDS).toArrow()
        return table.column("word").to_numpy().view(np.uint64)[::-1]

    def _prefixes(self, lines: Lines, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(words, lines, places)`` for the words at the start of each distinct line, rare ones first; the others follow by hash."""
        rank = np.argsort(frequent)
        known = frequent[rank]
        sizes = np.diff(lines.heads)
        line = np.repeat(np.arange(len(sizes)), sizes)
        at = np.minimum(np.searchsorted(known, lines.words), max(0, len(known) - 1))
        rarity = np.where(known[at] == lines.words, rank[at] + 1, 0) if len(known) else np.zeros(len(line), np.int64)
        # Words of a line come in the order of their hashes, which a stable sort keeps among the rare ones.
        words = lines.words[np.argsort(line * (FREQUENT_WORDS + 1) + rarity, kind="stable")]
        place = np.arange(len(line)) - lines.heads[:-1][line]
        # A similar set has at least ceil(t * size) of the words, so one of the first size - that + 1.
        needed = -(-sizes * self.similarity.numerator // self.similarity.denominator)
        chosen = place <= (sizes - needed)[line]
        return words[chosen], line[chosen], place[chosen]

    def _words_of(self, texts: DataFrame, frequent: np.ndarray, names: np.ndarray) -> np.ndarray:
        """The words under which the lines with these names are compared, in ascending order."""

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                lines = lines_of(batch.column("text"))
                words, line, _ = self._prefixes(lines, frequent)
                found = np.unique(words[_among(lines.name, names)[line]])
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["word"])

        words = texts.select("text").mapInArrow(read, "word long").distinct().toArrow().column("word")
        return np.sort(words.to_numpy().view(np.uint64))

    def _pairs(self, texts: DataFrame, frequent: np.ndarray, asked: Asked | None = None) -> DataFrame:
        """Pairs of a line and an earlier one that may be similar: the closest and a few more, or all for the lines asked for.

        A line that repeats an earlier one comes once, without a partner.
        Lines meet under the words at their start. What the comparison needs of them is
        packed into one row for each slice of texts and group of words.
        """
        packed = ", ".join(f"{c} binary" for c in _PACKED)

        def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                if asked and asked.words is not None:
                    words = words_of(batch.column("text"))
                    held = np.r_[0, np.cumsum(_among(word_hashes(words), asked.words))][words.first]
                    batch = batch.filter(pa.array(np.diff(held) > 0))
                lines = lines_of(batch.column("text"))
                if not len(lines.text):
                    continue
                words, line, place = self._prefixes(lines, frequent)
                if asked and asked.words is not None:
                    chosen = _among(words, asked.words)
                    words, line, place = words[chosen], line[chosen], place[chosen]
                group = (words % np.uint64(WORD_GROUPS)).astype(np.uint16)
                order = np.argsort(group, kind="stable")
                words, line, place, group = words[order], line[order], place[order], group[order]
                heads = np.flatnonzero(np.r_[True, group[1:] != group[:-1]][: len(group)])
                ends = np.r_[heads, len(group)]
                doc = batch.column("doc_id").to_numpy()[lines.text]
                size, sketch = np.diff(lines.heads), _sketches(lines)
                large = size[line] > _SMALL_LINE
                columns = [words >> np.uint64(32), lines.name.view(np.uint64)[line], (doc - doc.min()).view(np.uint64)[line]]
                columns += [lines.number[line], size[line], place, (sketch[:, 0] ^ sketch[:, 1])[line]]
                arrays = [pack(c, ends) for c in columns]
                arrays.append(pack(sketch[line[large], 1], np.r_[0, np.cumsum(large)][ends]))
                tag = batch.column("tag").to_numpy().view(np.uint32)[lines.text]
                arrays.append(pack(tag[line[place == 0]], np.r_[0, np.cumsum(place == 0)][ends]))
                fixed = [pa.array(group[heads].astype(np.int32)), pa.array(np.diff(ends)), pa.array(np.full(len(heads), doc.min()))]
                yield pa.RecordBatch.from_arrays(fixed + arrays, names=["part", "n", "base", *_PACKED])

        rows = texts.mapInArrow(emit, f"part int, n long, base long, {packed}")
        pair = "later long, later_doc long, earlier long, earlier_doc long, tied boolean, apart double, more boolean, tag int, line int"
        return rows.repartition("part").sortWithinPartitions("part").mapInArrow(self._compare(asked), pair)

    def _compare(self, asked: Asked | None):
        share = float(self.similarity)
        limit = (1 - share) / (1 + share)

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in whole_groups(batches, "part"):
                (word, name, doc, line, size, place, low, high), repeats = _unpacked(table)
                if len(repeats):
                    yield repeats
                begin = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
                begin = np.repeat(begin, np.diff(np.r_[begin, len(word)]))
                opened = None if asked is None or asked.names is None else _among(name, asked.names)
                best, link, met = np.full(len(word), np.inf), np.zeros(len(word), dtype=np.int64), np.zeros(len(word), dtype=np.int64)
                rows, step, noted = np.arange(len(word)), 0, []
                # Compare every line with the next smaller one of its word, then with the one before that, and so on.
                while len(rows):
                    step += 1
                    rows = rows[rows - step >= begin[rows]]
                    rows = rows[size[rows - step] >= share * size[rows] - 1e-6]
                    others = rows - step
                    both = size[others] + size[rows]
                    common = np.minimum(size[others] - place[others], size[rows] - place[rows])
                    fits = common >= both * share / (1 + share) - 1e-6
                    x, y, both = rows[fits], others[fits], both[fits]
                    # Of two large lines the whole sketches count, else the folded ones.
                    upper = np.where((size[x] > _SMALL_LINE) & (size[y] > _SMALL_LINE), high[x] ^ high[y], np.uint64(0))
                    flipped = np.bitwise_count(low[x] ^ low[y] ^ upper).astype(np.int64) + np.bitwise_count(upper)
                    fits = flipped <= both * limit + 1e-6
                    x, y, apart = x[fits], y[fits], flipped[fits] / both[fits]
                    if not len(x):
                        continue
                    tied = (doc[x] == doc[y]) & (line[x] == line[y])
                    follows = (doc[x] > doc[y]) | ((doc[x] == doc[y]) & (line[x] > line[y]))
                    for later, earlier, chosen in ((x, y, follows | tied), (y, x, ~follows)):
                        later, earlier, near, level = later[chosen], earlier[chosen], apart[chosen], tied[chosen]
                        if asked is None:
                            met[later] += 1
                            closer = near < best[later]
                            best[later[closer]], link[later[closer]] = near[closer], earlier[closer]
                            few = met[later] <= _NOTED
                            noted.append((later[few].astype(np.int32), earlier[few].astype(np.int32), near[few], level[few]))
                            continue
                        wanted = np.ones(len(later), dtype=bool) if opened is None else opened[later]
                        later, earlier, near, level = later[wanted], earlier[wanted], near[wanted], level[wanted]
                        yield _pair_rows(name, doc, later, earlier, level, near, np.zeros(len(later), dtype=bool))
                if noted:
                    sure = (best <= limit / 4) & (size <= _SMALL_LINE)  # sketches of long lines say little
                    later, earlier, near, level = (np.concatenate(c) for c in zip(*noted, strict=True))
                    chosen = ~sure[later]
                    yield _pair_rows(name, doc, later[chosen], earlier[chosen], level[chosen], near[chosen], met[later[chosen]] > _NOTED)
                    x = np.flatnonzero(met)
                    y, more = link[x], (met[x] > _NOTED) | ((met[x] > 1) & sure[x])
                    yield _pair_rows(name, doc, x, y, (doc[x] == doc[y]) & (line[x] == line[y]), best[x], more)

        return compare

    def _similar(self, texts: DataFrame, pairs: DataFrame) -> DataFrame:
        """Where ``later`` stands, of the pairs whose word sets are similar enough: ``later, doc_id, tag, line``."""
        sides = [F.struct(F.col(f"{side}_doc").alias("doc_id"), F.col(side).alias("name")) for side in ("later", "earlier")]
        asked = pairs.select("later", "earlier", "tied", F.posexplode(F.array(*sides)).alias("side", "at"))
        asked = asked.groupBy("at.doc_id").agg(F.collect_list(F.struct("at.name", "later", "earlier", "tied", "side")).alias("asked"))
        chosen = texts.join(_sent(materialize(asked, "asked")), "doc_id").select("doc_id", "tag", "text", "asked")
        pair = "later long, earlier long, side int, tied boolean, doc_id long, tag int, line int, words binary"
        sets = chosen.mapInArrow(_word_sets, pair).repartition("later").sortWithinPartitions("later", "earlier", "side", "tag")
        return materialize(sets.mapInArrow(self._verify, "later long, doc_id long, tag int, line int").distinct(), "near-lines")

    def _verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "later"):
            later, earlier, side, tag = (table.column(c).to_numpy() for c in ("later", "earlier", "side", "tag"))
            fresh = np.r_[True, (later[1:] != later[:-1]) | (earlier[1:] != earlier[:-1])]
            places = table.select(["later", "doc_id", "tag", "line"]).filter(pa.array(side == 0))
            # Rows that share an id may repeat a set.
            keep = fresh | np.r_[True, side[1:] != side[:-1]]
            table, pair = table.filter(pa.array(keep)), np.cumsum(fresh)[keep] - 1
            later, tag, tied = later[keep], tag[keep], table.column("tied").to_numpy()
            sizes = pc.binary_length(table.column("words")).to_numpy() // 8
            words = np.frombuffer(b"".join(table.column("words").to_pylist()), dtype=np.uint64)
            of = np.repeat(pair, sizes)
            order = np.lexsort((words, of))
            words, of = words[order], of[order]
            n = int(pair[-1]) + 1
            common = np.bincount(of[1:][(words[1:] == words[:-1]) & (of[1:] == of[:-1])], minlength=n)
            union = np.bincount(pair, weights=sizes, minlength=n).astype(np.int64) - common
            heads = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]])
            tails = np.r_[heads[1:], len(pair)] - 1
            # Of two lines in one place, the text with the smaller tag comes first.
            similar = (common * self.similarity.denominator >= union * self.similarity.numerator) & (~tied[heads] | (tag[heads] > tag[tails]))
            yield from places.filter(pa.array(_among(places.column("later").to_numpy(), later[heads][similar]))).to_batches()


def _tallied(counts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    words, uses = (np.concatenate(c) for c in zip(*counts, strict=True))
    order = np.argsort(words)
    words, uses = words[order], uses[order]
    heads = np.flatnonzero(np.r_[True, words[1:] != words[:-1]][: len(words)])
    uses = np.add.reduceat(uses, heads) if len(heads) else uses
    # Words seen once are not frequent. Their order is that of their hashes.
    words, uses = words[heads][uses > 1], uses[uses > 1]
    return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(uses)], names=["word", "uses"])


def _sent(df: DataFrame) -> DataFrame:
    """A stored table, marked to be sent to all tasks if it is small enough."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are among the ``known`` ones, which ascend."""
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _unpacked(table: pa.Table) -> tuple[list[np.ndarray], pa.RecordBatch]:
    """Each distinct line's first place under each word, by word and size, and the lines that repeat an earlier one."""
    counts = table.column("n").to_numpy()
    part = np.repeat(table.column("part").to_numpy().astype(np.uint64), counts)
    word, name, doc, line, size, place, low = (unpack(table.column(c), counts) for c in _PACKED[:7])
    word |= part << np.uint64(32)
    doc = doc.view(np.int64) + np.repeat(table.column("base").to_numpy(), counts)
    high, tag = np.zeros(len(size), dtype=np.uint64), np.zeros(len(size), dtype=np.uint64)
    for column, values, held in (("high", high, size > _SMALL_LINE), ("tag", tag, place == 0)):
        values[held] = unpack(table.column(column), np.diff(np.r_[0, np.cumsum(held)[np.cumsum(counts) - 1]]))
    tag = tag.astype(np.uint32).view(np.int32)
    name, line, size, place = (c.view(np.int64) for c in (name, line, size, place))

    same = mix(word) ^ name.view(np.uint64)
    order = np.argsort(same)
    twin = same[order][1:] == same[order][:-1]
    twin = np.r_[twin, False] | np.r_[False, twin]
    copies, order = order[twin], order[~twin]
    copies = copies[np.lexsort((tag[copies], line[copies], doc[copies], same[copies]))]
    heads = np.flatnonzero(np.r_[True, same[copies][1:] != same[copies][:-1]][: len(copies)])
    first = np.repeat(copies[heads], np.diff(np.r_[heads, len(copies)]))
    again = copies[(place[copies] == 0) & ((doc[copies] != doc[first]) | (line[copies] != line[first]) | (tag[copies] != tag[first]))]
    none = pa.nulls(len(again), pa.int64())
    columns = [pa.array(name[again]), pa.array(doc[again]), none, none, none.cast(pa.bool_()), none.cast(pa.float64()), none.cast(pa.bool_())]
    repeats = pa.RecordBatch.from_arrays([*columns, pa.array(tag[again]), pa.array(line[again].astype(np.int32))], names=_FOUND)

    order = np.r_[order, copies[heads]]
    order = order[np.argsort(size[order], kind="stable")]
    order = order[np.argsort(word[order], kind="stable")]
    return [c[order] for c in (word, name, doc, line, size, place, low, high)], repeats


def _pair_rows(name, doc, later, earlier, tied, apart, more) -> pa.RecordBatch:
    columns = [pa.array(c) for c in (name[later], doc[later], name[earlier], doc[earlier], tied, apart, more)]
    return pa.RecordBatch.from_arrays([*columns, *[pa.nulls(len(later), pa.int32())] * 2], names=_FOUND)


def _word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word sets of the lines that are asked for, once for each pair."""
    for batch in slices(batches):
        lines, asked = lines_of(batch.column("text")), batch.column("asked")
        if not len(lines.text):
            continue
        text = np.repeat(np.arange(len(asked)), pc.list_value_length(asked).to_numpy())
        wanted = asked.flatten()
        name = pc.struct_field(wanted, 0).to_numpy()
        # Lines by text and name; a wanted one is found by both.
        keys = mix(lines.text.astype(np.uint64)) ^ lines.name.view(np.uint64)
        order = np.argsort(keys, kind="stable")  # the first of equal lines is the one to find
        sought = mix(text.astype(np.uint64)) ^ name.view(np.uint64)
        at = order[np.minimum(np.searchsorted(keys[order], sought), len(order) - 1)]
        held = np.flatnonzero(keys[at] == sought)
        at, chosen = at[held], pa.array(held)
        sizes = np.diff(lines.heads)[at]
        ends = np.r_[0, np.cumsum(sizes)]
        words = lines.words[np.repeat(lines.heads[at] - ends[:-1], sizes) + np.arange(ends[-1])]
        packed = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer((ends * 8).astype(np.int32)), pa.py_buffer(words)])
        later, earlier, tied, side = (pc.struct_field(wanted, i).take(chosen) for i in (1, 2, 3, 4))
        doc, tag = (batch.column(c).take(pa.array(text[held])) for c in ("doc_id", "tag"))
        columns = [later, earlier, side, tied, doc, tag, pa.array(lines.number[at].astype(np.int32)), packed]
        yield pa.RecordBatch.from_arrays(columns, names=["later", "earlier", "side", "tied", "doc_id", "tag", "line", "words"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        total, removed, kept = [], [], []
        for text, gone in zip(batch.column("text").to_pylist(), batch.column("lines").to_pylist(), strict=True):
            drop = set(gone or ())
            total.append(0 if text is None else text.count("\n") + 1)
            removed.append(len(drop))
            kept.append("\n".join([x for i, x in enumerate(text.split("\n")) if i not in drop]) if drop else text)
        columns = [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_lines", "n_removed", "text"])
