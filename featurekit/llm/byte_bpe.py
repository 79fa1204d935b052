"""Byte-level BPE on the SentencePiece library: encoding by merge ranks, and decoding.

A file of ranks lists a vocabulary of byte strings. It becomes a SentencePiece BPE model: each byte
turns into one character, a piece's score is its negative rank, so that low ranks merge first, and
nothing is normalised. Texts are cut into pre-tokens like those of the tiktoken library, each
distinct pre-token of a batch is encoded once, and decoding maps characters back to bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from featurekit.llm.words import slices

#: English endings that stand alone behind an apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

LETTER, NUMBER, BLANK, OTHER = 1, 2, 3, 4


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """The vocabulary of a rank file: a Base64 byte string and its rank in each line."""
    pairs = (line.split() for line in lines.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def as_characters(token: bytes) -> str:
    """Every byte as the character of its number, and 0, which pieces can't hold, as number 256."""
    return token.decode("latin-1").replace("\0", "\u0100")


def as_bytes(piece: str) -> bytes:
    """The byte string that ``as_characters`` wrote as ``piece``."""
    return piece.replace("\u0100", "\0").encode("latin-1")


def piece_model(ranks: dict[bytes, int]) -> bytes:
    """The vocabulary as a serialised SentencePiece model whose piece ids are the ranks.

    Ranks must be gapless from 0 and cover all single bytes.
    """
    from sentencepiece import sentencepiece_model_pb2 as proto

    tokens = sorted(ranks, key=ranks.__getitem__)
    if [ranks[t] for t in tokens] != list(range(len(tokens))) or any(bytes([b]) not in ranks for b in range(256)):
        raise ValueError("ranks must be gapless from 0 and cover all single bytes")
    model = proto.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=as_characters(token), score=-rank)
    model.pieces.add(piece="<unk>", type=proto.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = proto.TrainerSpec.BPE
    model.trainer_spec.unk_id = len(tokens)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


@cache
def character_kinds() -> np.ndarray:
    """The kind of every code point, as tiktoken's own patterns tell them.

    Libraries follow different Unicode versions, so the letters of one are unknown to another.
    """
    import tiktoken

    points = [p for p in range(0x110000) if not 0xD800 <= p < 0xE000]
    every = "".join(map(chr, points))
    kinds = np.full(0x110000, OTHER, dtype=np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (BLANK, r"\s+")):
        single = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        found = bytes(single.encode_ordinary(every)).decode()
        kinds[np.frombuffer(found.encode("utf-32-le"), dtype=np.uint32)] = kind
    return kinds


def pre_tokens(texts: pa.Array, kind_of: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Cut texts into pre-tokens; the second result has the number of each text's first one, and their count.

    A pre-token is a contraction such as ``'s``, or a run of letters, of numbers or of other
    characters, with one space before it if there is one, or a run of blanks without the last
    one before a character.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = (np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8))[ends[0] : ends[-1]]
    ends = ends - ends[0]
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
    # Where characters begin in the bytes, and where texts begin among the characters.
    places = np.r_[np.flatnonzero((data & 0xC0) != 0x80), len(data)]
    edges = np.searchsorted(places, ends)
    # Each text gets a mark of no kind before and behind it, so that no rule looks into its neighbour.
    kinds = np.insert(kind_of[points], edges, 0)
    marks = edges + np.arange(len(edges))
    points = np.insert(points, edges, 0)
    blank, before = kinds == BLANK, np.r_[np.uint8(0), kinds[:-1]]
    after = np.r_[kinds[1:], np.uint8(0)]
    spaced = np.r_[False, (points == ord(" "))[:-1]]
    starts = np.where(blank, (before != BLANK) | ((after != BLANK) & (after != 0)), (kinds != before) & ~spaced)
    quotes = np.flatnonzero(starts & (points == ord("'")))
    for ending in CONTRACTIONS:
        hits = quotes[quotes + len(ending) < len(points)]
        for k, letter in enumerate(ending, 1):
            hits = hits[points[hits + k] == ord(letter)]
        starts[hits + 1] = False
        starts[hits + len(ending) + 1] = True
    starts[marks] = False
    is_character = np.ones(len(kinds), dtype=bool)
    is_character[marks] = False
    starts = np.flatnonzero(starts[is_character])
    offsets = np.r_[places[starts], len(data)].astype(np.int64)
    tokens = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return tokens, np.searchsorted(starts, edges)


class Codec:
    """Encodes and decodes texts inside a task."""

    def __init__(self, model: bytes, kind_of: np.ndarray | None = None):
        import sentencepiece

        self.kind_of = kind_of
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.tokens = [as_bytes(self.pieces.id_to_piece(i)) for i in range(self.pieces.unk_id())]
        self.known = pa.array(self.tokens, pa.large_binary())

    def _split(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words behind each other, and how many each word has."""
        whole = pc.index_in(words, self.known)
        new = whole.is_null().to_numpy(zero_copy_only=False)
        parts = self.pieces.encode([as_characters(w) for w in words.filter(whole.is_null()).to_pylist()], num_threads=1)
        counts = np.ones(len(words), dtype=np.int64)
        counts[new] = [len(p) for p in parts]
        ids = np.repeat(pc.fill_null(whole, 0).to_numpy(), counts)
        ids[np.repeat(new, counts)] = [i for p in parts for i in p]
        return ids, counts

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        tokens, first = pre_tokens(texts, self.kind_of)
        coded = tokens.dictionary_encode()
        ids, counts = self._split(coded.dictionary)
        codes = coded.indices.to_numpy()
        begins, lengths = (np.cumsum(counts) - counts)[codes], counts[codes]
        ends = np.r_[0, np.cumsum(lengths)]
        every = ids[np.repeat(begins - ends[:-1], lengths) + np.arange(ends[-1])].astype("<u4")
        offsets = (ends[first] * every.itemsize).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(every)])

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, dtype="<u4").tolist()))


def encode(text: Column, model: bytes) -> Column:
    """The token ids of a text, packed as little-endian unsigned 32-bit integers; a null text has none."""
    kind_of = character_kinds()

    @F.arrow_udf("binary")
    def packed_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(model, kind_of)
        for texts in batches:
            parts = [codec.encode(part["text"]) for part in slices([pa.record_batch([texts], ["text"])])]
            yield pa.concat_arrays([pa.array([], pa.binary()), *parts])

    return packed_ids(text)


def decode(packed: Column, model: bytes) -> Column:
    """The bytes that packed token ids stand for; null stays null."""

    @F.arrow_udf("binary")
    def spelled(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(model)
        for ids in batches:
            yield pa.array([None if i is None else codec.decode(i) for i in ids.to_pylist()], pa.binary())

    return spelled(packed)
