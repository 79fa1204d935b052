"""Jobs over the raw corpus tables: each reads ``<base_dir>/<table>.parquet`` and returns a result table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.llm import byte_bpe, divergence, exact_dedup, language_id, mixing, pieces, sharding, topk_search, toxicity, whitening
from featurekit.llm.jaccard_join import JaccardJoin
from featurekit.llm.line_dedup import LineDedup
from featurekit.llm.substring_dedup import SubstringDedup
from featurekit.llm.tables import materialize
from featurekit.sources.tables import read_named

#: Shards of the training set.
SHARDS = 40

#: Mixing weights, dealt to the sources in code-point order.
SOURCE_WEIGHTS = (3, 1, 2)


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard by consistent hashing of its id, and its slot there."""
    text = F.coalesce("text", F.lit(""))
    rows = read_named(spark, base_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = sharding.shard_rows(rows, F.col("doc_id"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the copy that stays in its place."""
    return exact_dedup.label_copies(read_named(spark, base_dir, "documents"))


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix takes of every document, in queue order."""
    docs = read_named(spark, base_dir, "documents")
    sizes = materialize(docs.select("doc_id", "source", mixing.count_words(F.col("text")).alias("size")), "sizes")
    queued = mixing.queue_documents(sizes, SOURCE_WEIGHTS, size=F.col("size"))
    return queued.orderBy("finish", "doc_id").select(
        "doc_id", "size", "source_size", "target", (F.col("passes") * F.col("size")).alias("taken"), "source", "finish"
    )


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the group of near copies it belongs to."""
    return JaccardJoin().label(read_named(spark, base_dir, "documents"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, how many words repeat earlier passages, and a digest of the rest."""
    cleaned = SubstringDedup().clean(read_named(spark, base_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def detect_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_named(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language_id.train(docs.where(~held_out))
    found = language_id.score(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best inner products of every hundredth vector with all others."""
    vectors = read_named(spark, base_dir, "embeddings")
    return topk_search.top_k(vectors, F.col("vec_id") % 100 == 0)


def score_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labels."""
    docs = read_named(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_named(spark, base_dir, "labels").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = labels.where(~held_out)
    model = toxicity.fit_network(docs, labels)
    # Texts are read where they lie; only their levels meet the labels.
    found = materialize(docs.select("doc_id", toxicity.levels(docs, model).alias("found")), "toxicity-levels")
    toxicity.set_cuts(model, found.join(labels, "doc_id").select("doc_id", "toxic", "found.*"))
    score = toxicity.toxicity_of(F.col("found"), model)
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return found.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn("predicted", predicted)


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three best segmentations of every document, and whether the best one spells its text again."""
    model = piece_model()
    docs = read_named(spark, base_dir, "documents").select("doc_id", "text")
    crc = F.crc32(F.col("text").cast("binary"))
    encoded = pieces.encode(docs.withColumn("text_crc32", crc), model, keep=("text_crc32",))
    spelled = pieces.decode(encoded, model)
    return spelled.select("doc_id", "ids", "score", "alternatives", crc.eqNullSafe(F.col("text_crc32")).alias("lossless"))


def near_duplicate_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier one."""
    return LineDedup().clean(read_named(spark, base_dir, "documents"))


def whiten_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four strongest whitened coordinates of every vector, one in each row."""
    vectors = read_named(spark, base_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(vectors, "embedding")
    placed = whitening.whiten(vectors, "embedding", model)
    rows = placed.select("vec_id", "white.deviation", F.posexplode("white.position").alias("at", "whitened"))
    explained = F.element_at(F.array(*map(F.lit, model.explained.tolist())), F.col("at") + 1)
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained.cast("double").alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def rank_model(folder: str | None = None) -> bytes:
    """The byte-level BPE vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return byte_bpe.piece_model(byte_bpe.read_ranks(file.read()))


def encode_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids, and of the text that they spell."""
    model = rank_model()
    docs = read_named(spark, base_dir, "documents").select("doc_id", byte_bpe.encode(F.col("text"), model).alias("ids"))
    return docs.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("ids"), model), 256).alias("decoded_sha256"),
    )


def compare_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and each one's leading terms."""
    return divergence.audit(read_named(spark, base_dir, "documents"))
