"""Whitening, byte-level BPE and the source audit against plain versions, on small odd tables."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from featurekit.llm import byte_bpe, divergence, jobs, whitening
from tests.conftest import data_dir
from tests.llm.conftest import odd_documents
from tests.oracle import assert_matches_sql

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def odd_vectors() -> list[tuple]:
    """Made up: three directions of different spread, repeated and tied vectors, nulls and non-finite entries."""
    draw = np.random.default_rng(5)
    rows = [(i, (draw.normal(size=6) * (9, 4, 2, 1, 0.5, 0)).tolist(), "x") for i in range(300)]
    rows += [(i, rows[7][1], None) for i in range(300, 400)]
    return [*rows, (400, None, "x"), (401, [1.0, None], "x"), (402, [float("nan")] * 6, "x"), (403, [float("inf")] * 6, "x"), (None, [0.5], "x")]


def test_whitening_matches_a_dense_eigensolver(spark):
    """Short vectors count as ending in zeros; a column named like the result is replaced."""
    rows = odd_vectors()
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>, white string")
    model = whitening.fit(table, "vector")
    usable = [(i, v) for i, v, _ in rows if v and all(c is not None and np.isfinite(c) for c in v)]
    grid = {(i, k): [int(np.floor(256 * c)) for c in v] + [0] * (6 - len(v)) for k, (i, v) in enumerate(usable)}
    points = np.array(sorted({tuple(x) for x in grid.values()}))
    assert model.count == len(points) and list(model.sums) == points.sum(axis=0).tolist()
    values, vectors = np.linalg.eigh(np.cov(points.T, bias=True))
    assert np.allclose(model.variances, values[::-1][:4], rtol=1e-10)
    assert np.allclose(model.explained, values[::-1][:4] / values.sum(), rtol=1e-10)
    assert np.allclose(np.abs((vectors[:, ::-1][:, :4].T * model.components).sum(axis=1)), 1, atol=1e-12)
    assert model.identity_error < 1e-9
    found = Counter((r["vec_id"], r["white"]["deviation"]) for r in whitening.whiten(table, "vector", model).collect())
    sums = points.sum(axis=0)
    assert found == Counter((i, int(((len(points) * np.array(x) - sums) ** 2).sum())) for (i, _), x in grid.items())
    placed = {r["vec_id"]: r["white"]["position"] for r in whitening.whiten(table, "vector", model).collect()}
    expected = (np.array(grid[3, 3]) - sums / len(points)) @ model.components.T / np.sqrt(model.variances)
    assert np.allclose(placed[3], expected)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [])], [(1, [0.5, 2.0]), (2, [0.5, 2.0])]])
def test_whitening_without_spread_has_no_components(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, vector array<float>")
    model = whitening.fit(table, "vector")
    assert len(model.components) == 0
    assert all(r["white"]["position"] == [] for r in whitening.whiten(table, "vector", model).collect())


def test_deviations_beyond_64_bits_are_null(spark):
    table = spark.createDataFrame([(1, [1e300]), (2, [-3.0]), (3, [2e7])], "vec_id long, vector array<double>")
    model = whitening.Whitening(3, (0,), np.ones((1, 1)), np.ones(1), np.ones(1), 0.0)
    found = {r["vec_id"]: r["white"]["deviation"] for r in whitening.whiten(table, "vector", model).collect()}
    assert found == {1: None, 2: (3 * 768) ** 2, 3: None}


def test_small_variances_keep_their_precision():
    draw = np.random.default_rng(2)
    base, _ = np.linalg.qr(draw.normal(size=(9, 9)))
    spread = 10.0 ** -np.arange(9)
    columns = whitening.orthogonal_columns(whitening.cholesky(base * spread @ base.T))
    assert np.allclose(np.sort((columns**2).sum(axis=1))[::-1], spread, rtol=1e-6)


def ranks() -> dict[bytes, int]:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return byte_bpe.read_ranks(file.read())


def test_byte_bpe_equals_tiktoken():
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks(), special_tokens={})
    codec = byte_bpe.Codec(byte_bpe.piece_model(ranks()), byte_bpe.character_kinds())
    draw = random.Random(3)
    bits = ["'", "s", "t", "re", "ve", "m", "ll", "d", " ", " ", "\n", "\t", "a", "É", "1", "٣", "!", "\0", " ", "漢", "\U0001f600", "́", "S"]
    texts = ["".join(draw.choices(bits, k=draw.randrange(14))) for _ in range(5000)]
    texts += ["a" * 3000, "ab" * 5000, " " * 999, "'" * 777, "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)]
    for text, packed in zip(texts, codec.encode(pa.array(texts)).to_pylist(), strict=True):
        assert np.frombuffer(packed, dtype="<u4").tolist() == plain.encode_ordinary(text), repr(text[:80])
        assert codec.decode(packed) == text.encode()


def test_byte_bpe_round_trip(odd_docs, no_docs):
    """A null text has no ids and spells an empty one."""
    model = byte_bpe.piece_model(ranks())
    ids = odd_docs.withColumn("ids", byte_bpe.encode(F.col("text"), model))
    spelled = ids.select("doc_id", byte_bpe.decode(F.col("ids"), model).alias("text")).collect()
    assert Counter((i, bytes(t)) for i, t in spelled) == Counter((i, (t or "").encode()) for i, t, *_ in odd_documents())
    assert no_docs.select(byte_bpe.encode(F.col("text"), model)).count() == 0
    with pytest.raises(ValueError):
        byte_bpe.piece_model({b"a": 0})


def expected_audit(docs: list[tuple], least: int) -> Counter:
    """Every rank by plain counting."""
    counts, holders, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in docs:
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        counts[lang, source].update(words)
        holders[lang].update(set(words))
    found = Counter()
    for lang, sources in groups.items():
        kept = [t for t, n in holders[lang].items() if n >= least]

        def share(used: Counter, term: str, kept: list = kept) -> int:
            return 1 + 10**9 * (used[term] + 5) // (sum(used[t] for t in kept) + 5 * len(kept))

        whole = sum((counts[lang, s] for s in sources), Counter())
        for source in sources:
            used = counts[lang, source]
            pairs = [(-sum(abs(share(used, t) - share(counts[lang, o], t)) for t in kept), o.encode()) for o in sources - {source}]
            gains = [(share(whole, t) - share(used, t), t.encode()) for t in kept if used[t]]
            for part, rows in (("pair", pairs), ("term", [g for g in gains if g[0] < 0])):
                for rank, (value, item) in enumerate(sorted(rows)[: None if part == "pair" else 50], 1):
                    found[lang, source, part, item.decode(), -value, rank] += 1
    return found


@pytest.mark.parametrize("least,block,tile", [(2, 1 << 18, 256), (2, 7, 2), (1000, 7, 2)])
def test_source_audit_matches_plain_counting(odd_docs, no_docs, monkeypatch, least, block, tile):
    """Also with tiny blocks and tiles, and where no term is kept."""
    monkeypatch.setattr(divergence, "MIN_DOCUMENTS", least)
    monkeypatch.setattr(divergence, "BLOCK_COUNTS", block)
    monkeypatch.setattr(divergence, "TILE_SOURCES", tile)
    assert Counter(tuple(r) for r in divergence.audit(odd_docs).collect()) == expected_audit(odd_documents(), least)
    assert divergence.audit(no_docs).count() == 0


def test_equal_subtrees_are_one_node():
    """Two groups with equal counts on 1,000 places share all nodes, and one pair prices them."""
    places = np.tile(np.arange(1000), 2)
    forest = divergence.SegmentForest(np.repeat([0, 1], 1000), places, np.full(2000, 4), 3)
    assert forest.roots[0] == forest.roots[1] > 0 == forest.roots[2]
    assert max(len(kinds) for kinds in forest.levels) <= 3
    pair, left, right, times = forest.leaf_pairs(np.array([0, 0]), np.array([1, 2]))
    assert list(zip(pair.tolist(), left.tolist(), right.tolist(), times.tolist(), strict=True)) == [(0, 4, 4, 1000), (1, 4, 0, 1000)]


def test_shares_stay_exact_for_huge_counts():
    count, total = 9 * 10**13 + 7, 4 * 10**15 + 1
    expected = 1 + 10**9 * (count + 5) // (total + 5 * 3)
    assert divergence.shares(np.array([count]), np.array([total]), np.array([3])).tolist() == [expected]


def test_source_audit_job_matches_sql(spark):
    assert assert_matches_sql(jobs.compare_sources(spark, data_dir("odd")), data_dir("odd"), divergence.AUDIT_SQL) > 0
