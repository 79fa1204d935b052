"""Exact duplicates: group by a content hash, compare the bytes, keep one row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def fold_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and everything else as it is; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    # In pure ASCII the quick built-in does the same.
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def label_copies(docs: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when their bytes are, after lower-casing A-Z; a null text
    equals an empty one. The largest ``doc_id`` of a group is kept. A null id is
    kept only if its whole group has null ids. Rows that repeat an id and text
    get equal rows here; ``drop_copies`` keeps one of them.

    The grouping key is the 128-bit hash together with the text itself, so two
    texts that share a hash stay apart. Copies collapse within each scan task
    before the shuffle, whatever share of all rows a group holds.
    """
    texts = docs.select("doc_id", fold_ascii(F.col("text")).alias("_text"))
    groups = (
        texts.groupBy(content_hash(F.col("_text")).alias("_hash"), "_text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select(F.sha2("_text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    return (
        texts.select("doc_id", F.sha2("_text", 256).alias("text_sha256"))
        .join(groups, "text_sha256")
        .select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
        )
    )


def drop_copies(docs: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """``docs`` with exactly one row for each distinct text, the one with the largest ``doc_id``.

    Equality is that of ``label_copies``. Among rows with the same text and id,
    the one whose other columns compare largest stays. All columns are returned.
    """
    others = [c for c in docs.columns if c != "doc_id"]
    row = F.struct(F.col("doc_id"), *(F.col(f"`{c}`") for c in others))
    return (
        docs.select(fold_ascii(F.col("text")).alias("_text"), row.alias("_row"))
        .groupBy(content_hash(F.col("_text")).alias("_hash"), "_text")
        .agg(F.max("_row").alias("_row"))
        .select(*(F.col("_row").getField(c).alias(c) for c in docs.columns))
    )
