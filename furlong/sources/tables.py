"""Loading the input tables of a data folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from furlong.schema import RAW_RESULT_COLUMNS
from furlong.session import table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a data folder, stored as `<root>/<name>.parquet`."""
    return spark.read.parquet(table_path(root, name))


def state(spark: SparkSession, root: str, name: str) -> str:
    """A digest of a table's files and their change times, so that new data in a folder is noticed."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(root, name))
    return hashlib.sha1(repr(sorted(map(tuple, listed.select("path", "modificationTime", "length").collect()))).encode()).hexdigest()


def result_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw result rows with every field as text, in the fixed column order."""
    df = read_table(spark, root, "result_rows")
    return df.select(*[df[c].cast("string").alias(c) for c in RAW_RESULT_COLUMNS])


def result_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "result_pages")


def odds_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "odds_snapshots")


def runner_scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "runner_scores")


def eval_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "eval_records")
