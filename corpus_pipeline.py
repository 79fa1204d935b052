"""From raw documents to token ids for language-model training, in five stages.

Each stage takes ``(spark, docs, base_dir)``, works on all that the one before
kept, and is written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.llm import exact_dedup, mixing, pieces, toxicity
from featurekit.llm.jaccard_join import JaccardJoin
from featurekit.llm.jobs import SOURCE_WEIGHTS, piece_model
from featurekit.llm.tables import materialize
from featurekit.sources.tables import read_named


def reject_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the classifier, trained on the labelled ones, finds toxic."""
    labels = read_named(spark, base_dir, "labels").select("doc_id", "toxic")
    model = toxicity.fit_network(docs, labels)
    found = docs.select("doc_id", toxicity.levels(docs, model).alias("found")).join(labels, "doc_id")
    toxicity.set_cuts(model, found.select("doc_id", "toxic", "found.*"))
    return docs.where(toxicity.toxicity_of(toxicity.levels(docs, model), model) < toxicity.THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Documents are told apart by their ids and texts, so that some may share an id or have none.
    """
    digest = F.unhex(F.md5(F.coalesce("text", F.lit("").cast("string"))))
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), digest.alias("digest"))
    groups = JaccardJoin().label(docs.select(name.alias("doc_id"), "text"))
    first = groups.where(F.col("doc_id") == F.col("component_id")).select("component_id").distinct()
    return docs.join(first, name == first["component_id"], "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take documents from all sources at their target weights, some of them twice."""
    return mixing.mix_documents(docs, SOURCE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Turn texts into piece ids, with the next best segmentations for subword sampling."""
    return pieces.encode(docs, piece_model(), keep=("source", "lang"))


STAGES = [
    ("toxicity", reject_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_named(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
