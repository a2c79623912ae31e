"""Exact duplicates by progressive refinement: length, then a hash of the start, then of everything."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm.tables import documents, join_groups, keep, slot


def _shared(rows: DataFrame, into: str) -> DataFrame:
    """Slots that more than one row falls into; a row alone in its slot has no equal."""
    return F.broadcast(rows.groupBy(F.col(into)).count().filter("count > 1").select(into, F.lit(True).alias(f"{into}_shared")))


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", start: int = 64, also: tuple[str, ...] = ()) -> DataFrame:
    """Each document's group of equal texts.

    Returns a row per input row: key, keep_id (the group's largest key), group_size, kept and the
    columns named in `also`.
    Null counts as the empty text. When a key is repeated, every row with the largest key is
    marked kept. Other columns don't matter.

    Texts are compared by length first, those that aren't alone by the hash of their first
    `start` characters, and only what remains by SHA-256 over the whole text. Each step filters
    the next through a table of at most 2^20 slots, so no text is ever shuffled.
    """
    content: Column = F.coalesce(F.col(text).cast("string"), F.lit(""))
    carried = [f"also_{name}" for name in also]
    rows = docs.select(F.col(key).alias("id"), content.alias("content"), *(F.col(a).alias(b) for a, b in zip(also, carried))).withColumn("size", F.octet_length("content"))
    by_size = rows.withColumn("by_size", slot("size"))
    left = by_size.join(_shared(by_size.select("by_size"), "by_size"), "by_size", "left")
    by_start = left.withColumn("by_start", F.when(F.col("by_size_shared"), slot("size", F.substring("content", 1, start))))
    left = by_start.join(_shared(by_start.filter("by_size_shared").select("by_start"), "by_start"), "by_start", "left")
    marks = keep(left.select("id", F.when(F.col("by_start_shared"), F.unhex(F.sha2("content", 256))).alias("digest"), *carried), "marks")
    groups = keep(marks.filter("digest is not null").groupBy("digest").agg(
        F.max("id").alias("keep_id"), F.count("*").alias("group_size")), "groups")
    copies = join_groups(marks.filter("digest is not null"), groups, ["digest"], "group_size")
    alone = marks.filter("digest is null").select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), *carried)
    return copies.select("id", "keep_id", "group_size", *carried).unionByName(alone).select(
        F.col("id").alias(key), "keep_id", "group_size", F.expr("id <=> keep_id").alias("kept"),
        *(F.col(b).alias(a) for a, b in zip(also, carried)))


def documents_with_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of equal texts among all documents, with each text's SHA-256."""
    docs = documents(spark, sf_dir).withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    return exact_copies(docs, also=("text_sha256",))
