"""Words of whole texts as numpy arrays, a few nanoseconds a byte.

Texts arrive as Arrow columns. Their UTF-8 bytes are cut at blanks and hashed
without creating a Python string per word, which keeps the per-word cost of the
operators in this package near that of the scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A word is a longest run of characters other than the six ASCII blanks.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Texts are worked on in slices of about this many bytes (a longer text stands alone).
SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_IS_LETTER = np.zeros(256, dtype=bool)
_IS_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        if len(cls.up) < n:
            n = max(n, SLICE_BYTES + (1 << 16))
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(n, base & _MASK, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))


class Words(NamedTuple):
    """Byte ranges of the words of several texts."""

    data: np.ndarray  # the bytes of all texts
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # one past the last byte of each word
    first: np.ndarray  # first[i] is the index of text i's first word; one more entry closes the last text
    offsets: np.ndarray  # first byte of each text; one more entry closes the last text


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each slice hold about ``size`` bytes."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        slot = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(slot)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            yield batch.slice(start, end - start)


def words_of(texts: pa.Array, letters_only: bool = False) -> Words:
    """The words of every text; a null text has none.

    With ``letters_only`` a word is a run of ASCII letters and non-ASCII characters.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, dtype=np.uint8)
    data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    inside = (_IS_LETTER if letters_only else _IS_WORD)[data]
    # A word also begins where a text begins, and ends where a text ends.
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:]
    heads = offsets[:-1][np.diff(offsets) > 0]
    begins[heads] = inside[heads]
    finishes[heads[1:] - 1] = inside[heads[1:] - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets), offsets)


def _sums(words: Words, fold_case: bool) -> np.ndarray:
    _Powers.reach(len(words.data) + 1)
    sums = np.zeros(len(words.data) + 1, dtype=np.uint64)
    np.cumsum((_FOLDED_VALUES if fold_case else _BYTE_VALUES)[words.data] * _Powers.up[: len(words.data)], out=sums[1:])
    return sums


def word_hashes(words: Words, fold_case: bool = False, prefix: int | None = None) -> np.ndarray:
    """A 64-bit hash of each word, or of its first ``prefix`` bytes.

    ``fold_case`` treats A-Z as a-z.
    """
    sums = _sums(words, fold_case)
    ends = words.ends if prefix is None else np.minimum(words.ends, words.starts + prefix)
    return mix((sums[ends] - sums[words.starts]) * _Powers.down[words.starts])


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` neighbouring values, by its first position."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(length):
        total *= np.uint64(_BASE)
        total += hashes[k : k + n]
    return mix(total)
