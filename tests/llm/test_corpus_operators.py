"""Corpus operators against brute force, on small documents with odd rows."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from featurekit.llm import exact_dedup, language_id, mixing, pieces, sharding, topk_search, toxicity
from featurekit.llm.components import connected_components
from featurekit.llm.jaccard_join import JaccardJoin
from featurekit.llm.line_dedup import LineDedup
from featurekit.llm.substring_dedup import SubstringDedup
from featurekit.llm.tables import pack, unpack
from featurekit.sources.storage import shared_root
from tests.llm.conftest import odd_documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def rows(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_shards_are_gapless_and_grow_only_into_the_new_one(odd_docs, no_docs):
    placed = sharding.shard_rows(odd_docs, F.col("doc_id"), 4).collect()
    assert len(placed) == len(odd_documents())
    slots = defaultdict(list)
    for row in placed:
        slots[row["shard"]].append(row["slot"])
        assert row["grown_shard"] in (row["shard"], 4)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({(r["doc_id"], r["shard"]) for r in placed}) == len({r["doc_id"] for r in placed})
    assert sharding.shard_rows(no_docs, F.col("doc_id"), 4).count() == 0


def test_jump_hash_moves_the_necessary_fraction():
    keys = np.arange(100_000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    before, after = sharding.jump_hash(keys, 9), sharding.jump_hash(keys, 10)
    assert set(after[before != after]) == {9}
    assert 0.09 < (before != after).mean() < 0.11


def test_jump_hash_equals_one_key_at_a_time():
    """The published loop, in whole numbers of any size."""

    def shard(key: int, shards: int) -> int:
        at, following = -1, 0
        while following < shards:
            at = following
            key = (key * 2862933555777941757 + 1) % 2**64
            following = int((at + 1) * (2**31 / ((key >> 33) + 1)))
        return at

    keys = np.random.default_rng(4).integers(0, 2**64, 3000, dtype=np.uint64)
    for shards in (1, 2, 40, 1000):
        assert sharding.jump_hash(keys, shards).tolist() == [shard(k, shards) for k in keys.tolist()]


def expected_copies():
    groups = defaultdict(list)
    for doc_id, text, *_ in odd_documents():
        groups[(text or "").translate(FOLD)].append(doc_id)
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        for i in ids:
            yield i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()


def test_exact_copies_match_brute_force(odd_docs, no_docs):
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert rows(exact_dedup.label_copies(odd_docs), *columns) == Counter(expected_copies())
    assert exact_dedup.label_copies(no_docs).count() == 0


def test_texts_that_share_a_hash_stay_apart(odd_docs):
    same = exact_dedup.label_copies(odd_docs, content_hash=lambda text: F.lit("collision"))
    assert rows(same, "doc_id", "keep_id", "group_size", "kept", "text_sha256") == Counter(expected_copies())
    kept = exact_dedup.drop_copies(odd_docs, content_hash=lambda text: F.lit("collision"))
    assert kept.columns == odd_docs.columns
    assert kept.count() == len({(t or "").translate(FOLD) for _, t, *_ in odd_documents()})


def test_near_copies_match_brute_force(odd_docs, no_docs):
    docs = [(i, WORD.findall((t or "").translate(FOLD))) for i, t, *_ in odd_documents()]
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()} for _, w in docs]
    group = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    lowest = defaultdict(list)
    for g, (i, _) in zip(group, docs, strict=True):
        lowest[g] += [i] if i is not None else []
    expected = Counter((i, len(s), min(lowest[g], default=None)) for (i, _), s, g in zip(docs, sets, group, strict=True))
    assert rows(JaccardJoin().label(odd_docs), "doc_id", "n_shingles", "component_id") == expected
    assert JaccardJoin().label(no_docs).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(0, 60)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_repeated_passages_match_brute_force(odd_docs, no_docs):
    docs = [(i, WORD.findall(t or "")) for i, t, *_ in odd_documents()]
    first = {}
    for i, words in docs:
        for k in range(len(words) - 12):
            if i is not None:
                run = tuple(words[k : k + 13])
                first[run] = min(first.get(run, i), i)
    expected = Counter()
    for i, words in docs:
        gone = set()
        for k in range(len(words) - 12):
            if i is not None and first[tuple(words[k : k + 13])] < i:
                gone |= set(range(k, k + 13))
        expected[i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)] += 1
    assert rows(SubstringDedup().clean(odd_docs), "doc_id", "n_words", "n_removed", "text") == expected
    assert SubstringDedup().clean(no_docs).count() == 0


def test_passages_that_share_a_name_and_most_of_a_hash_stay(spark):
    """The first two texts are made up so that five bytes of their hashes agree; the third one does repeat the second."""
    shared = " ".join(f"w{i}" for i in range(5, 16))
    texts = [(1, f"w573 {shared} w82"), (2, f"w414 {shared} w1160"), (3, f"more w414 {shared} w1160")]
    cleaned = SubstringDedup().clean(spark.createDataFrame(texts, "doc_id long, text string"))
    assert rows(cleaned, "doc_id", "n_removed", "text") == Counter([(1, 0, texts[0][1]), (2, 0, texts[1][1]), (3, 13, "more")])


def test_windows_are_filed_in_few_bytes():
    """What is shuffled to find repeats, for each window of 800 texts."""
    texts = [prose(i, 400) for i in range(800)]
    columns = [pa.array(range(800), pa.int64()), pa.array(range(800), pa.int32()), pa.array(texts)]
    filed = SubstringDedup()._windows(iter([pa.RecordBatch.from_arrays(columns, names=["doc_id", "tag", "text"])]), 3)
    assert sum(rows.nbytes for rows in filed) < 8 * 800 * 388


def test_near_duplicate_lines_match_brute_force(odd_docs, no_docs):
    earlier, expected = [], Counter()
    documents = sorted({(i, t) for i, t, *_ in odd_documents() if i not in (None, 21)}, key=lambda d: d[0])
    for i, text in documents:
        kept = []
        for line in [] if text is None else text.split("\n"):
            words = set(WORD.findall(line))
            if not words or not any(5 * len(words & e) >= 4 * len(words | e) for e in earlier):
                kept.append(line)
            earlier += [words] if words else []
        lines = 0 if text is None else text.count("\n") + 1
        expected[i, lines, lines - len(kept), None if text is None else "\n".join(kept)] += 1
    unique = odd_docs.where("doc_id <> 21")
    assert rows(LineDedup().clean(unique), "doc_id", "n_lines", "n_removed", "text") == expected
    assert LineDedup().clean(odd_docs).count() == odd_docs.count()
    assert LineDedup().clean(no_docs).count() == 0


def test_line_dedup_stores_far_less_than_the_texts(spark):
    """Lines made up from few words share many of them, yet only those that may be similar are stored."""
    texts = [(i, "\n".join(prose(1000 * i + k, 25) for k in range(60))) for i in range(400)]
    before = set(Path(shared_root(spark)).glob("featurekit/*"))
    cleaned = LineDedup().clean(spark.createDataFrame(texts, "doc_id long, text string"))
    assert cleaned.agg(F.sum("n_lines")).first()[0] == 400 * 60
    folders = set(Path(shared_root(spark)).glob("featurekit/*")) - before
    stored = sum(file.stat().st_size for folder in folders for file in folder.glob("*.parquet"))
    assert stored < 0.25 * sum(len(t) for _, t in texts)


def test_packed_numbers_come_back():
    counts = np.array([2, 0, 3])
    heads = np.r_[0, np.cumsum(counts)]
    groups = [pack(np.array(v, dtype=np.uint64), heads) for v in ([1, 2, 3, 4, 255], [0, 1, 2, 3, 1 << 63])]
    values = unpack(pa.chunked_array(groups), np.r_[counts, counts])
    assert values.tolist() == [1, 2, 3, 4, 255, 0, 1, 2, 3, 1 << 63]


def test_mix_meets_its_targets(spark, no_docs):
    docs = [(i, "w " * (1 + i % 9), f"s{i % 4}" if i % 3 else "s0") for i in range(900)] + [(900, None, None), (901, "w", None)]
    queued = mixing.queue_documents(spark.createDataFrame(docs, "doc_id long, text string, source string"), (3, 1, 2)).toPandas()
    by_source = queued.assign(taken=queued["size"] * queued["passes"]).groupby("source", dropna=False)
    targets, sizes, taken = by_source["target"].first(), by_source["size"].sum(), by_source["taken"].sum()
    assert abs(targets.sum() - 1.5 * sizes.sum()) < 1e-6
    assert (targets <= 2 * sizes + 1e-6).all() and (abs(taken - targets) <= 9).all()
    free = targets[targets < 2 * sizes - 1e-6] / [w for s, w in zip(targets.index, (3, 1, 2, 3, 1), strict=True) if targets[s] < 2 * sizes[s] - 1e-6]
    assert free.max() - free.min() < 1e-6
    assert mixing.mix_documents(no_docs, (1,)).count() == 0


def test_mix_survives_odd_rows_and_repeats(odd_docs):
    first, again = (rows(mixing.mix_documents(odd_docs, (3, 1, 2)), "doc_id", "source") for _ in range(2))
    assert first == again and max(first.values()) <= 2 * 3


def test_top_k_matches_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in draw.normal(0, 1, 8)]) for i in range(700)]
    vectors += [(700, vectors[5][1]), (701, vectors[5][1]), (800, None), (900, [1.0, None] * 4), (1000, [float("nan")] * 8), (None, [1.0] * 8)]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    good = [(i, np.floor(1024 * np.array(v))) for i, v in vectors if i is not None and i < 800]
    expected = Counter()
    for q, v in good:
        if q % 100 == 0:
            best = sorted((-int(v @ x), i) for i, x in good if i != q)[:10]
            expected.update((q, k, i, -s) for k, (s, i) in enumerate(best, 1))
    assert rows(topk_search.top_k(df, F.col("vec_id") % 100 == 0), "query_id", "rank", "vec_id", "score") == expected
    assert topk_search.top_k(df.where("false"), F.col("vec_id") % 100 == 0).count() == 0


def test_tree_search_prunes_clusters_and_keeps_ties():
    draw = np.random.default_rng(5)
    centres = draw.normal(0, 300, (20, 8))
    vectors = np.floor(centres[draw.integers(0, 20, 3000)] + draw.normal(0, 10, (3000, 8)))
    vectors[:500] = vectors[0]
    ids = draw.permutation(3000)
    asked = ids % 100 == 0
    trees = [topk_search.CoverTree.build(ids[i : i + 1000], vectors[i : i + 1000]) for i in range(0, 3000, 1000)]
    assert all(len(tree.nodes) > 5 for tree in trees)
    search = topk_search.DualSearch(topk_search.CoverTree.build(ids[asked], vectors[asked]), 10)
    for tree in trees:
        search.search(tree)
    for query, vector, found in zip(search.queries.ids, search.queries.vectors, search.found, strict=True):
        others = ids != query
        best = np.lexsort((ids[others], -(vectors[others] @ vector)))[:10]
        assert ids[others][best].tolist() == found.tolist()


def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_best_segmentations_match_enumeration():
    lattice = pieces.PieceLattice(model())

    def every(text, at=0, score=0.0, ids=()):
        if at == len(text):
            yield score, list(ids)
        for end, gain, added in lattice._edges(text, at) if at < len(text) else ():
            yield from every(text, end, score + gain, (*ids, *added))

    for text in ("hello wo", "the (cat.", "ab  c!d", " é a\nb", "▁x"):
        packed, score, others = lattice.encode(text, 4)
        ids = np.frombuffer(packed, np.int32).tolist()
        found = [(score, ids)] + [(s, ids[:start] + new + ids[stop:]) for s, start, stop, new in others]
        scores = sorted((s for s, _ in every(" " + text)), reverse=True)[: len(found)]
        assert np.allclose([s for s, _ in found], scores)
        assert len({tuple(i) for _, i in found}) == len(found)
        assert all(lattice.decode(i) == text for _, i in found)


def test_tied_segmentations_follow_the_best_one():
    """Made-up runs of two letters: the same pieces in another order, whose sums differ in the last digit."""
    lattice = pieces.PieceLattice(model())
    for text in ("ababbbbabbaaaaababbbaaaababbbaaaabaaabbbbaa", "bbbbbbaaaaaaaabbbaaaaabbbaab"):
        ids, score, others = lattice.encode(text, 3)
        best = np.frombuffer(ids, np.int32).tolist()
        found = [best] + [[*best[:start], *new, *best[stop:]] for _, start, stop, new in others]
        assert len({tuple(f) for f in found}) == 3 and {lattice.decode(f) for f in found} == {text}
        assert all(s <= score for s, *_ in others)


def test_encoding_is_lossless(odd_docs, no_docs):
    encoded = pieces.encode(odd_docs, model())
    assert rows(pieces.decode(encoded, model()), "doc_id", "text") == Counter((i, t) for i, t, *_ in odd_documents())
    assert pieces.encode(no_docs, model()).count() == 0


def test_languages_are_told_apart(spark, odd_docs, no_docs):
    """Two made-up languages: one writes words backwards."""
    texts = [(i, prose(i, 30) if i % 2 else prose(i, 30)[::-1], "aa" if i % 2 else "bb") for i in range(200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    learned = language_id.train(docs.where("doc_id < 150"))
    found = language_id.score(docs.where("doc_id >= 150"), learned, keep=("lang",))
    assert found.where("lang = lang_pred").count() >= 49
    odd = {(r["doc_id"], r["text"]): r["lang_pred"] for r in language_id.score(odd_docs, learned).join(odd_docs, "doc_id").collect()}
    assert odd[7, None] == odd[8, ""] == odd[9, " \t\n "] == "und" and odd[1, prose(1, 80)] == "aa"
    untrained = language_id.train(no_docs)
    assert {r["lang_pred"] for r in language_id.score(odd_docs, untrained).collect()} == {"und"}


def test_rare_grams_are_learned(spark):
    """Made up: one word occurs once among more than a million letters."""
    docs = spark.createDataFrame([(i, "lo mi " * 4000, "aa") for i in range(90)] + [(90, "zyxw", "aa")], "doc_id long, text string, lang string")
    learned = language_id.train(docs)
    codes, _ = language_id.gram_codes(pa.array(["zyxw"]))
    assert np.isin(codes, learned.models[0].levels[-1][0]).all()


def test_rare_languages_have_limits(spark):
    """Two made-up languages: two texts are written backwards."""
    texts = [(i, prose(i, 8)[:: -1 if i < 2 else 1], "bb" if i < 2 else "aa") for i in range(6000)]
    learned = language_id.train(spark.createDataFrame(texts, "doc_id long, text string, lang string"))
    assert learned.languages == ["aa", "bb"] and np.isfinite(learned.limits).all()


def test_letters_are_told_by_their_whole_code_point():
    texts = ["\U0001f914\U0001f923", "\U00020000\U00020001", "\U0001f914", "\U00020020", None, "a \U0001f914 b"]
    codes, first = language_id.gram_codes(pa.array(texts))
    # Each word has its letters and the blank behind it.
    assert np.diff(first).tolist() == [0, 3, 0, 2, 0, 4]
    assert codes[first[3]] & np.uint64(0xFFFF) != 0x20


def test_kneser_ney_shares_sum_to_one():
    codes, _ = language_id.gram_codes(pa.array([prose(1, 400)]))
    kinds, counts = np.unique(codes, return_counts=True)
    learned = language_id.KneserNey(kinds, counts)
    letters = np.unique(codes & np.uint64(0xFFFF))
    for context in (kinds[:5] >> np.uint64(16)).tolist():
        total = np.exp(learned.log_shares(np.uint64(context << 16) | letters)).sum()
        assert 0.95 < total <= 1.001


def test_toxic_words_are_learned(spark, odd_docs, no_docs):
    """The marked texts are made up: they hold one of three invented words."""
    texts = []
    for i in range(600):
        words = prose(i, 25).split()
        if i % 5 == 0:
            words[i % 25] = ("grumblat", "snorfle", "vexxit")[i % 3]
        texts.append((i, " ".join(words), int(i % 5 == 0)))
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    scored = toxicity.score(docs.where("doc_id >= 450"), toxicity.train(docs.where("doc_id < 450"))).toPandas()
    right = (scored["toxicity"] >= toxicity.THRESHOLD) == (scored["toxic"] == 1)
    assert right.mean() > 0.97
    untrained = toxicity.train(no_docs.withColumn("toxic", F.lit(1)))
    odd = toxicity.score(odd_docs, untrained).toPandas()
    assert len(odd) == len(odd_documents()) and odd["toxicity"].between(0, 1).all()


def test_cuts_are_set_on_all_labels(spark):
    """The toxic texts are made up: they hold an invented word. Few of the Spanish ones are toxic."""
    texts = []
    for i in range(4000):
        spanish, toxic = i % 2 == 1, i % 10 == 0 or i % 100 == 1
        opening = "los que del las" if spanish else "the of and to"
        texts.append((i, f"{opening} {prose(i, 8)} {'grumblat' if toxic else 'meadow'}", int(toxic)))
    learned = toxicity.train(spark.createDataFrame(texts, "doc_id long, text string, toxic int"), max_rows=1000)
    cuts = dict(zip(toxicity.FUNCTION_WORDS, learned.cuts.tolist(), strict=True))
    assert cuts["de"] == cuts["fr"] != cuts["es"]
