"""The corpus pipeline on small made-up documents that share ids, have none, and carry columns with awkward names."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
import pytest
from featurekit.llm import pieces
from featurekit.llm.jobs import piece_model
from pyspark.sql import functions as F
from tests.llm.conftest import edited, prose

AWKWARD = ["_order", "_bucket", "_text", "_hash", "_row", "size", "target", "finish", "source_size", "toxicity", "level", "row", "component_id", "found"]


def write(spark, folder, rows, toxic):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.select("*", *[F.lit(f"own {c}").alias(c) for c in AWKWARD])
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(len(rows))], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return docs


def test_stages_work_row_by_row_and_keep_all_columns(spark, tmp_path):
    """Ten near copies share one id, ten have none, and every tenth document holds an invented toxic word."""
    rows = [(i, prose(i, 30) + (" grumblat snorfle" if i % 10 == 0 else ""), "en", f"s{i % 3}", i) for i in range(300)]
    base = prose(1000, 90)
    rows += [(777 if k < 10 else None, edited(base, [4 * k]), None, None, k) for k in range(20)] + [(5, None, None, None, 0), (5, "", "en", "s0", 0)]
    docs = write(spark, tmp_path, rows, set(range(0, 300, 10)))
    taken = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, str(tmp_path)), "stage")
        taken.append(docs.collect())
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", *AWKWARD]
        assert all(r[c] == f"own {c}" for r in taken[-1] for c in AWKWARD)
    clean, distinct, apart, mixed = ([r["text"] for r in part] for part in taken)
    assert not any("grumblat" in (t or "") for t in clean) and len(clean) == 270 + 22
    assert len(distinct) == 270 + 21
    near = [t for t in apart if t and set(t.split()) & {f"new{4 * k}" for k in range(20)}]
    assert len(near) == 1 and len(apart) == 270 + 2
    assert max(Counter(mixed).values()) <= 2 and set(mixed) <= set(apart)


@pytest.mark.parametrize("rows", [[], [(1, "only one text", "en", None, 0)]])
def test_pipeline_runs_on_tiny_tables(spark, tmp_path, rows):
    write(spark, tmp_path, rows, set())
    assert corpus_pipeline.run(spark, str(tmp_path)).count() <= 2 * len(rows)


def test_encoding_stage_takes_tied_segmentations(spark):
    """A made-up run of two letters that falls into the same pieces in different orders."""
    text = "ababbbbabbaaaaababbbaaaababbbaaaabaaabbbbaa"
    docs = spark.createDataFrame([(1, text, "en", "s0")], "doc_id long, text string, lang string, source string")
    (row,) = corpus_pipeline.encode(spark, docs, "").collect()
    assert len(row["alternatives"]) == 2


def test_encoding_stage_takes_long_runs_of_one_letter(spark):
    """Made-up runs without a blank, which fall into their pieces in countless orders of the same score."""
    texts = ["a" * 20_000, "=" * 20_000, "ab" * 10_000]
    docs = spark.createDataFrame([(i, t, "en", "s0") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    encoded = corpus_pipeline.encode(spark, docs, "")
    assert [r["text"] for r in pieces.decode(encoded, piece_model()).orderBy("doc_id").collect()] == texts
    assert all(len(r["alternatives"]) == 2 for r in encoded.collect())
