"""SentencePiece encoding with the n best segmentations, and exact decoding."""

from __future__ import annotations

import heapq
import math
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from featurekit.llm.words import slices

_MARK = "▁"  # stands for a blank inside pieces
#: Chunks whose segmentation a task remembers at least, those used last.
_REMEMBERED = 300_000


def _chunks(pieces: Iterable[str]) -> re.Pattern[str]:
    """A pattern that cuts texts where no piece reaches across, so each part can be segmented alone.

    Pieces have blanks only at their start and no line breaks. In most vocabularies
    no ASCII digit or mark follows a Latin letter either, which sets words apart
    from the marks behind them.
    """
    letter, mark = r"[A-Za-zÀ-ÖØ-öø-ɏ]", r"[!-@\[-`{-~]"
    mixed = re.compile(letter + mark)
    if any(mixed.search(piece) for piece in pieces):
        return re.compile(r"\n| *[^ \n]+| +")
    word = rf" *{letter}+(?={mark}|[ \n]|\Z)"
    other = rf" *[^ \n]+?(?:(?<={letter})(?={mark})|(?=[ \n])|\Z)"
    return re.compile(rf"{word}|{other}|\n| +")


class PieceLattice:
    """Segments texts over a SentencePiece vocabulary by the summed scores of their pieces.

    A unigram model's scores are used as they are. A BPE model scores a piece by
    minus its merge rank; rank r then counts as a log probability of -log(r + 2),
    by Zipf's law. Characters outside the vocabulary, and the blank mark itself,
    are spelled as bytes.
    """

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = processor.get_piece_size()
        normal = [i for i in range(size) if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))]
        scores = {i: processor.get_score(i) for i in normal}
        if all(s == int(s) for s in scores.values()):
            scores = {i: -math.log(rank + 2) for rank, i in enumerate(normal)}
        self.pieces = {processor.id_to_piece(i).replace(_MARK, " "): (scores[i], i) for i in normal}
        # Each beginning of a piece; those that are pieces themselves with score and id.
        self.known = {piece[:k]: None for piece in self.pieces for k in range(1, len(piece) + 1)} | self.pieces
        self.chunk = _chunks(self.pieces)
        self.bytes = {int(processor.id_to_piece(i)[3:5], 16): i for i in range(size) if processor.is_byte(i)}
        self.byte_score = min(s for s, _ in self.pieces.values()) - 1.0
        self.spelling = [b""] * size
        for piece, (_, i) in self.pieces.items():
            self.spelling[i] = piece.encode()
        for value, i in self.bytes.items():
            self.spelling[i] = bytes([value])
        self._letters = np.frombuffer(b"".join(self.spelling), dtype=np.uint8)
        self._lengths = np.array([len(s) for s in self.spelling])
        self._begins = np.cumsum(self._lengths) - self._lengths
        self._best: dict[str, tuple[bytes, float, float]] = {}
        self._older: dict[str, tuple[bytes, float, float]] = {}
        self._lists: dict[tuple[str, int], list[tuple[float, tuple[int, ...]]]] = {}

    def _edges(self, chunk: str, start: int) -> Iterator[tuple[int, float, tuple[int, ...]]]:
        """``(end, score, ids)`` of all pieces that begin at ``start``."""
        single = False
        for end in range(start + 1, len(chunk) + 1):
            found = self.known.get(chunk[start:end], False)
            if found is False:
                break
            if found:
                single |= end == start + 1
                yield end, found[0], (found[1],)
        if not single:
            spelled = chunk[start].encode("utf-8", "surrogatepass")
            yield start + 1, self.byte_score * len(spelled), tuple(self.bytes[b] for b in spelled)

    def _forward(self, chunk: str) -> tuple[list[float], list[float], list[tuple[int, int | None]]]:
        """Viterbi: the best score up to each place, the next best one into it, and the best one's last edge.

        An edge is its start and its piece's id, or None for a character spelled as bytes.
        """
        size, known = len(chunk), self.known
        best, second = [-math.inf] * (size + 1), [-math.inf] * (size + 1)
        last: list[tuple[int, int | None]] = [(0, None)] * (size + 1)
        best[0] = 0.0
        for start in range(size):
            behind, end = best[start], start + 1
            found = known.get(chunk[start], False)
            if not found:
                total = behind + self.byte_score * len(chunk[start].encode("utf-8", "surrogatepass"))
                if total > best[end]:
                    best[end], second[end], last[end] = total, best[end], (start, None)
                elif total > second[end]:
                    second[end] = total
            while found is not False:
                if found:
                    total = behind + found[0]
                    if total > best[end]:
                        best[end], second[end], last[end] = total, best[end], (start, found[1])
                    elif total > second[end]:
                        second[end] = total
                end += 1
                if end > size:
                    break
                found = known.get(chunk[start:end], False)
        return best, second, last

    def best(self, chunk: str) -> tuple[bytes, float, float]:
        """The best segmentation's ids (32-bit), its score, and how much the next one loses against it."""
        found = self._best.get(chunk)
        if found is not None:
            return found
        found = self._older.get(chunk)
        if found is None:
            best, second, last = self._forward(chunk)
            at, parts, gap = len(chunk), [], math.inf
            while at:
                gap = min(gap, best[at] - second[at])
                start, piece = last[at]
                if piece is None:
                    parts += [self.bytes[b] for b in reversed(chunk[start].encode("utf-8", "surrogatepass"))]
                else:
                    parts.append(piece)
                at = start
            parts.reverse()
            found = (array("i", parts).tobytes(), best[-1], gap)
        if len(self._best) >= _REMEMBERED:
            self._older, self._best = self._best, {}
        self._best[chunk] = found
        return found

    def n_best(self, chunk: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """Up to ``n`` segmentations of a chunk, the one of ``best`` first.

        A-star runs backward from the end of the lattice. The forward Viterbi score
        of a place is exactly what the rest of a path can still gain there, so
        complete paths leave the queue in order of their scores. Sums of the same
        pieces in another order can differ in the last digit; such ties never
        count as better than the best one.

        Only the ``n`` best ends of a path can matter at a place, so it is left
        ``n`` times at most. In a long run of one letter they would otherwise
        multiply without end.
        """
        if (chunk, n) in self._lists:
            return self._lists[chunk, n]
        best, _, _ = self._forward(chunk)
        into: list[list[tuple[int, float, tuple[int, ...]]]] = [[] for _ in range(len(chunk) + 1)]
        for start in range(len(chunk)):
            for end, score, ids in self._edges(chunk, start):
                into[end].append((start, score, ids))
        order, left = count(), [0] * (len(chunk) + 1)
        # A path is its first piece's ids and the path behind it.
        queue = [(-best[-1], next(order), len(chunk), 0.0, None)]
        found = []
        while queue and len(found) < n:
            total, _, at, behind, path = heapq.heappop(queue)
            if at == 0:
                parts: list[int] = []
                while path:
                    ids, path = path
                    parts += ids
                found.append((-total, tuple(parts)))
                continue
            left[at] += 1
            if left[at] > n:
                continue
            for start, score, ids in into[at]:
                gained = behind + score
                heapq.heappush(queue, (-(best[start] + gained), next(order), start, gained, (ids, path)))
        if len(self._lists) >= _REMEMBERED // 10:
            self._lists.clear()
        first = tuple(np.frombuffer(self.best(chunk)[0], np.int32).tolist())
        top = found[0][0]
        others = [(min(score, top), ids) for score, ids in found if ids != first]
        self._lists[chunk, n] = [(top, first), *others[: n - 1]]
        return self._lists[chunk, n]

    def encode(self, text: str, n: int = 1) -> tuple[bytes, float, list[tuple[float, int, int, list[int]]]]:
        """The best segmentation of a text, its score, and the ``n`` - 1 next ones.

        Each of those is ``(score, start, stop, ids)``: put ``ids`` in place of
        ``start`` to ``stop`` of the best one. Only the chunks that lose least by a
        change can differ in the n best, so only they are searched.
        """
        chunks = self.chunk.findall(" " + text) if text else []
        parts = [self.best(chunk) for chunk in chunks]
        ids, score = b"".join([p[0] for p in parts]), math.fsum(p[1] for p in parts)
        if n < 2 or not parts:
            return ids, score, []
        gaps = np.array([p[2] for p in parts])
        open_chunks = sorted(np.argsort(gaps, kind="stable")[: n - 1].tolist())
        lists = [self.n_best(chunks[c], n) for c in open_chunks]
        ranked: list[tuple[float, tuple[int, ...]]] = [(0.0, ())]
        for found in lists:
            grown = [(loss + found[0][0] - s, (*pick, k)) for loss, pick in ranked for k, (s, _) in enumerate(found)]
            ranked = heapq.nsmallest(n, grown)
        places = np.r_[0, np.cumsum([len(p[0]) // 4 for p in parts])]
        others = []
        for loss, pick in ranked[1:]:
            changed = [k for k, rank in enumerate(pick) if rank]
            low, high = open_chunks[changed[0]], open_chunks[changed[-1]]
            chosen = {open_chunks[k]: lists[k][pick[k]][1] for k in changed}
            new = [i for c in range(low, high + 1) for i in chosen.get(c, np.frombuffer(parts[c][0], np.int32).tolist())]
            others.append((score - loss, int(places[low]), int(places[high + 1]), new))
        return ids, score, others

    def decode_all(self, ids: pa.Array) -> pa.Array:
        """The texts of many lists of ids at once; a null list gives a null text."""
        numbers, sizes = ids.flatten().to_numpy(), pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        lengths = self._lengths[numbers]
        ends = np.cumsum(lengths)
        taken = np.repeat(self._begins[numbers] - (ends - lengths), lengths) + np.arange(lengths.sum())
        bounds = np.r_[0, ends][np.r_[0, np.cumsum(sizes)]]
        # The blank before each text was added by encoding.
        spelled = np.delete(self._letters[taken], bounds[:-1][sizes > 0])
        bounds = bounds - np.r_[0, np.cumsum(sizes > 0)]
        texts = pa.Array.from_buffers(
            pa.large_binary(), len(ids), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(spelled)]
        )
        return pc.if_else(ids.is_valid(), texts, None).cast(pa.string())

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded."""
        return b"".join([self.spelling[i] for i in ids])[1:].decode("utf-8", "replace")


def encode(docs: DataFrame, model: bytes, n: int = 3, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, ids, score, alternatives`` of every document, after the columns in ``keep``.

    ``model`` is the content of a SentencePiece model file.

    ``alternatives`` holds the ``n`` - 1 next best segmentations as changes to
    ``ids``. A null text gives null ids, an empty one no ids.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    change = pa.struct([("score", pa.float64()), ("start", pa.int32()), ("stop", pa.int32()), ("ids", pa.list_(pa.int32()))])

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = PieceLattice(sent.value)
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            found = [lattice.encode(text or "", n) for text in texts]
            offsets = np.cumsum([0, *(len(ids) // 4 for ids, _, _ in found)]).astype(np.int32)
            values = np.frombuffer(b"".join([ids for ids, _, _ in found]), dtype=np.int32)
            missing = pa.array([text is None for text in texts])
            columns = [
                *(batch.column(c) for c in batch.schema.names if c != "text"),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(values), mask=missing),
                pa.array([None if text is None else score for text, (_, score, _) in zip(texts, found, strict=True)], pa.float64()),
                pa.array([[dict(zip(change.names, c, strict=True)) for c in others] for _, _, others in found], pa.list_(change)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    texts = docs.select(*keep, "doc_id", "text")
    names = [*keep, "doc_id", "ids", "score", "alternatives"]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema if f.name != "text")
    changes = "array<struct<score: double, start: int, stop: int, ids: array<int>>>"
    return texts.mapInArrow(segment, f"{fields}, ids array<int>, score double, alternatives {changes}")


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with the ``text`` that its ``ids`` spell added; null ids give a null text."""
    sent = encoded.sparkSession.sparkContext.broadcast(model)
    encoded = encoded.drop("text")

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = PieceLattice(sent.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                yield part.append_column("text", lattice.decode_all(part.column("ids")))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(spell, f"{fields}, text string")
