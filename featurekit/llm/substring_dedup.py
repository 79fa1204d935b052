"""Long repeats across documents, found by recompression.

Recompression names the parts of a word sequence round by round: first runs of
one word, then pairs. Which neighbours form a pair depends on their names alone,
so equal passages get equal names in their interior, wherever they stand. Names
are hashes, which agree across all tasks without an exchange. Each window of
words is filed under a name from its interior, and only windows that share that
name are compared: first by a few bytes of their hashes, which leaves the repeats
and some that look alike by chance, then those by their whole hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from featurekit.llm.tables import pack, unpack, whole_groups
from featurekit.llm.words import mix, run_hashes, slices, word_hashes, words_of

_NONE = np.uint64((1 << 64) - 1)
#: Bytes of a window's hash that find the windows to verify, and those that verify them.
_FEW_BYTES, _ALL_BYTES = 3, 8
#: Names are dealt into so many groups, whose windows are compared one group after the other.
NAME_GROUPS = 2048
_PACKED = ("key", "doc", "tag", "start", "count", "size")
_SPANS = "doc_id long, tag int, start int, count int"


def name_parts(words: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Named parts of several texts: ``(names, from, to)`` for each round of pairs.

    ``from`` and ``to`` enclose every word that the name depends on, so that an
    equal stretch of words elsewhere holds the same name at the same place.
    ``first`` holds the index of each text's first word, and the word count.
    """
    n = len(words)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    edge = np.r_[True, text[1:] != text[:-1], True]
    # Runs of one word become one part. Where a run ends is known from its neighbours.
    heads = np.flatnonzero(np.r_[True, (words[1:] != words[:-1]) | edge[1:-1]])
    ends = np.r_[heads[1:], n]
    names = mix(words[heads] ^ (ends - heads).astype(np.uint64))
    # A part at the edge of its text depends on that edge, which no other stretch shares.
    low = np.where(edge[heads], -n, heads - 1)
    high = np.where(edge[ends], 2 * n, ends + 1)
    owner = text[heads]
    for _ in range(2):
        if len(names) < 2:
            return
        left = (mix(names) & np.uint64(1)) == 0
        joins = left[:-1] & ~left[1:] & (owner[:-1] == owner[1:])
        at = np.flatnonzero(joins)
        pair_names = run_hashes(names, 2)[at]
        yield pair_names, low[at], high[at + 1]
        # A part that stays single depends on both neighbours.
        wide_low = np.minimum(low, np.r_[-n, low[:-1]])
        wide_high = np.maximum(high, np.r_[high[1:], 2 * n])
        names, low_next, high_next = names.copy(), wide_low, wide_high
        names[at], low_next[at], high_next[at] = pair_names, low[at], high[at + 1]
        stays = np.r_[True, ~joins]
        names, low, high, owner = names[stays], low_next[stays], high_next[stays], owner[stays]


def file_windows(words: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """For each window start, the name under which the window is filed.

    It is the smallest name in the window's interior, from the latest round that
    has one there. A window without any is filed under its own hash.
    """
    n = len(words)
    best = run_hashes(words, length) | np.uint64(3 << 62)
    for rank, (names, low, high) in enumerate(name_parts(words, first)):
        held = np.full(n + length, _NONE)
        span = np.full(n + length, length + 1, dtype=np.int64)
        inside = (low >= 0) & (high <= n) & (high - low <= length)
        held[low[inside]] = (names[inside] >> np.uint64(2)) | np.uint64((1 - rank) << 62)
        span[low[inside]] = (high - low)[inside]
        for offset in range(length):
            reach = slice(offset, offset + len(best))
            np.minimum(best, np.where(span[reach] <= length - offset, held[reach], _NONE), out=best)
    return best


class SubstringDedup:
    """Removes passages of at least ``length`` words that a document with a smaller id also holds."""

    def __init__(self, length: int = 13):
        self.length = length

    def clean(self, docs: DataFrame) -> DataFrame:
        """One row per document: ``doc_id, n_words, n_removed, text``.

        A word goes if it lies in a window of ``length`` words whose sequence also
        starts in a document with a smaller ``doc_id``. Windows are judged on the
        input, so all but the first holder of a passage lose it. ``text`` joins the
        kept words by one blank. Null texts have no words. Documents with null ids
        keep theirs and take nothing from others; rows that share an id do not
        affect each other.
        """
        texts = docs.select("doc_id", F.hash("text").alias("tag"), "text")
        alike = self._marks(texts.where("doc_id is not null"), _FEW_BYTES)
        marks = self._marks(texts.join(alike, ["doc_id", "tag"], "left").select("doc_id", "tag", "text", "spans"), _ALL_BYTES)
        schema = StructType([texts.schema["doc_id"]]).add("n_words", "long").add("n_removed", "long")
        schema.add(StructField("text", StringType()))
        return texts.join(marks, ["doc_id", "tag"], "left").select("doc_id", "text", "spans").mapInArrow(self._cut, schema)

    def _marks(self, texts: DataFrame, size: int) -> DataFrame:
        """The ``spans`` of windows in each text that others share by ``size`` bytes of their hashes."""
        packed = ", ".join(f"{c} binary" for c in (*_PACKED, "hashes"))
        windows = texts.mapInArrow(partial(self._windows, size=size), f"part int, n long, base long, {packed}")
        grouped = windows.repartition("part").sortWithinPartitions("part")
        marks = grouped.mapInArrow(partial(self._repeated, size=size), f"{_SPANS}, sure boolean")
        return marks.groupBy("doc_id", "tag").agg(F.collect_list(F.struct("start", "count", "sure")).alias("spans"))

    def _windows(self, batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
        """Windows by the name they are filed under; neighbours with one name share an entry.

        The entries of a slice whose names fall into one group are packed into a row.
        A window that an earlier document of the slice also holds is repeated for
        certain. It goes out marked, without hashes, under a key of its own. Of
        texts with ``spans``, only the windows in these count.
        """
        verify = size == _ALL_BYTES
        for batch in slices(b.filter(b.column("spans").is_valid()) if verify else b for b in batches):
            words = words_of(batch.column("text"))
            lengths = np.diff(words.first)
            hashes = word_hashes(words)
            if len(hashes) < self.length:
                continue
            key, window = file_windows(hashes, words.first, self.length), run_hashes(hashes, self.length)
            row = np.repeat(np.arange(len(lengths)), lengths)
            start = np.arange(len(hashes)) - words.first[row]
            fits, sure = start <= (lengths - self.length)[row], np.zeros(len(row), dtype=bool)
            if verify:
                asked, sure = _covered(batch.column("spans"), words.first)
                fits &= asked
            valid = np.flatnonzero(fits)
            key, window, row, start = key[valid], window[valid], row[valid], start[valid]
            if not len(valid):
                continue
            doc = batch.column("doc_id").to_numpy()
            known = sure[valid] | _later(window, doc[row])
            key = np.where(known, mix(window), key)
            apart = (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)
            heads = np.flatnonzero(np.r_[True, apart | (known[1:] != known[:-1]) | (~known[1:] & (key[1:] != key[:-1]))])
            ends = np.r_[heads[1:], len(key)]
            before = np.r_[0, np.cumsum(~known)]
            begin, sizes = before[heads], before[ends] - before[heads]
            part = (key[heads] % np.uint64(NAME_GROUPS)).astype(np.uint16)
            order = np.argsort(part, kind="stable")
            part, heads, ends, begin, sizes = part[order], heads[order], ends[order], begin[order], sizes[order]
            groups = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
            bounds, last = np.r_[groups, len(part)], np.r_[0, np.cumsum(sizes)]
            chosen = np.repeat(begin - last[:-1], sizes) + np.arange(last[-1])
            kept = np.ascontiguousarray(window[~known][chosen].view(np.uint8).reshape(-1, 8)[:, :size])
            hashes = [None, pa.py_buffer((last[bounds] * size).astype(np.int32)), pa.py_buffer(kept)]
            at, base = row[heads], doc.min()
            tag = batch.column("tag").to_numpy().view(np.uint32)
            columns = [key[heads], (doc - base).view(np.uint64)[at], tag[at], start[heads], ends - heads, sizes]
            fixed = [part[groups].astype(np.int32), np.diff(bounds), np.full(len(groups), base)]
            arrays = [*map(pa.array, fixed), *[pack(c, bounds) for c in columns], pa.Array.from_buffers(pa.binary(), len(groups), hashes)]
            yield pa.RecordBatch.from_arrays(arrays, names=["part", "n", "base", *_PACKED, "hashes"])

    def _repeated(self, batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
        """Spans of windows that a document with a smaller id also holds.

        As long as windows are still to be verified, their first holders' come with them.
        """
        for packed in whole_groups(batches, "part"):
            counts = packed.column("n").to_numpy()
            names, doc, tag, first, count, sizes = (unpack(packed.column(c), counts) for c in _PACKED)
            doc, sizes = doc.view(np.int64) + np.repeat(packed.column("base").to_numpy(), counts), sizes.view(np.int64)
            columns = [names, doc, tag.astype(np.uint32).view(np.int32), first.astype(np.int32), count.astype(np.int32)]
            table = pa.table(columns, names=["key", "doc_id", "tag", "start", "count"])
            marked = table.filter(pa.array(sizes == 0)).select(["doc_id", "tag", "start", "count"])
            yield from marked.append_column("sure", pa.array(np.ones(len(marked), dtype=bool))).to_batches()
            table, sizes = table.filter(pa.array(sizes > 0)).combine_chunks(), sizes[sizes > 0]
            if not len(sizes):
                continue
            row = np.repeat(np.arange(len(sizes)), sizes)
            wide = np.zeros((len(row), 8), dtype=np.uint8)
            joined = b"".join(packed.column("hashes").to_pylist())
            wide[:, :size] = np.frombuffer(joined, dtype=np.uint8).reshape(-1, size)
            key = table.column("key").to_numpy()
            values, docs = mix(wide.view(np.uint64).ravel()) ^ key[row], table.column("doc_id").to_numpy()[row]
            later = _later(values, docs)
            if size < _ALL_BYTES:
                later |= _later(values, ~docs)  # in reverse order of ids
            # Neighbouring repeated windows of a row form a span.
            heads = np.flatnonzero(later & np.r_[True, ~later[:-1] | (row[1:] != row[:-1])])
            tails = np.flatnonzero(later & np.r_[~later[1:] | (row[1:] != row[:-1]), True])
            begin = np.r_[0, np.cumsum(sizes)][row[heads]]
            start = table.column("start").to_numpy()[row[heads]] + heads - begin
            source = table.select(["doc_id", "tag"]).take(pa.array(row[heads]))
            spans = source.append_column("start", pa.array(start.astype(np.int32)))
            spans = spans.append_column("count", pa.array((tails - heads + 1).astype(np.int32)))
            yield from spans.append_column("sure", pa.array(np.full(len(heads), size == _ALL_BYTES))).to_batches()

    def _cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            total, removed, kept = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                words = (text.as_py() or "").encode().split()
                total.append(len(words))
                if spans.is_valid:
                    steps = np.zeros(len(words) + 1, dtype=np.int64)
                    start, count = (spans.values.field(i).to_numpy() for i in (0, 1))
                    np.add.at(steps, start, 1)
                    np.add.at(steps, start + count + self.length - 1, -1)
                    stays = np.cumsum(steps[:-1]) == 0
                    words = list(compress(words, stays.tolist()))
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            columns = [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_removed", "text"])


def _covered(spans: pa.ListArray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words of several texts begin a window of their spans, and of their sure ones."""
    text = np.repeat(np.arange(len(spans)), pc.list_value_length(spans).to_numpy())
    start, count, sure = (pc.struct_field(spans.flatten(), i).to_numpy(zero_copy_only=False) for i in range(3))
    begin, found = first[text] + start, []
    for chosen in (np.ones(len(sure), dtype=bool), sure):
        steps = np.zeros(first[-1] + 1, dtype=np.int64)
        np.add.at(steps, begin[chosen], 1)
        np.add.at(steps, (begin + count)[chosen], -1)
        found.append(np.cumsum(steps[:-1]) > 0)
    return found[0], found[1]


def _later(values: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether a smaller document has the same value."""
    order = np.lexsort((docs, values))
    value, doc = values[order], docs[order]
    heads = np.flatnonzero(np.r_[True, value[1:] != value[:-1]])
    lowest = np.repeat(doc[heads], np.diff(np.r_[heads, len(value)]))
    later = np.empty(len(values), dtype=bool)
    later[order] = doc > lowest
    return later
