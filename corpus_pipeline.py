"""Prepares a text corpus for training: good documents, once each, free of benchmark items, as token ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furlong.llm import benchmark_leaks, bpe, exact_copies, near_copies, quality
from furlong.llm.tables import documents, keep, without


def good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality network, fitted on the labelled ones, gives 0.5 or more."""
    return quality.passing(docs, quality.learnt(spark, sf_dir, docs))


def different(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, the document with the largest id."""
    return without(docs, exact_copies.exact_copies(docs).filter("not kept"))


def distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, on five-word shingles, the document with the smallest id."""
    return without(docs, near_copies.near_copies(docs, width=5, percent=80).filter("not kept"))


def unseen(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without(docs, benchmark_leaks.leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids and the text that they decode to."""
    return bpe.encoded(docs)


STAGES = [
    ("quality classifier", good),
    ("exact dedup", different),
    ("MinHash near-dedup", distinct),
    ("benchmark decontamination", unseen),
    ("BPE encoding and decoding", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each one's result written and read back for the next."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
