"""Token ids of a corpus in seekable compressed files, one frame a document."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm.bpe import encoder, tokenizer_path
from furlong.llm.frames import Frames, files, framed, write_rows
from furlong.llm.tables import documents
from furlong.session import fresh_path, ship_package

#: The id after each document's last token.
END = 1


def write_tokens(docs: DataFrame, folder: str, path: str | None = None, key: str = "doc_id", text: str = "text") -> None:
    """Encodes every whole text and writes its ids, in ascending order of the key, into a new folder.

    Each document is a frame of little-endian unsigned 32-bit ids, the last of which is END. After
    the documents comes a frame with their keys, as signed 64-bit numbers. Files hold ranges of
    keys, in the order of their numbers. Null texts count as empty; null keys come first and are
    stored as the smallest number. Rows that repeat a key each have a frame. Other columns aren't
    stored. An empty table makes a folder without documents.
    """
    path = tokenizer_path(path)
    ship_package(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(-2**63).cast("long")).alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))

    def write(batches):
        keys, encode, end = [], encoder(path).encode, np.array([END], "<u4").tobytes()

        def contents():
            for batch in batches:
                keys.append(batch.column(0).to_numpy().astype("<i8").tobytes())
                for content in batch.column(1):
                    yield encode(content.as_py()) + end
            yield b"".join(keys)

        held = []
        for row in framed(contents()):
            held.append(row)
            if len(held) == 512:
                yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["value"])
                held = []
        if keys:
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["value"])

    write_rows(rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(write, "value binary"), folder)


def read_tokens(spark: SparkSession, folder: str, only: list[int] | None = None) -> DataFrame:
    """Documents of such a folder: id, start (ids of all documents before) and ids (binary, as stored).

    With `only`, a list of keys, no other document is decompressed.
    """
    ship_package(spark)
    wanted = None if only is None else np.array(only, np.int64)

    def sizes(batches):
        for batch in batches:
            for part, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                total = sum(size for size, _ in Frames(data.as_py()).sizes[:-1]) // 4
                yield pa.RecordBatch.from_pydict({"part": [part], "n": [total]})

    # A number for each file, which Spark's driver has in its list of files as well.
    totals = sorted(tuple(x) for x in files(spark, folder).mapInArrow(sizes, "part long, n long").collect())
    starts = dict(zip([part for part, _ in totals], accumulate([n for _, n in totals], initial=0)))

    def read(batches):
        for batch in batches:
            for part, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                frames = Frames(data.as_py())
                keys = np.frombuffer(frames[len(frames) - 1], "<i8")
                begin = starts[part] + np.concatenate([[0], np.cumsum([size // 4 for size, _ in frames.sizes[:-1]])])
                chosen = np.arange(len(keys)) if wanted is None else np.flatnonzero(np.isin(keys, wanted))
                for at in range(0, len(chosen), 512):
                    some = chosen[at:at + 512]
                    yield pa.RecordBatch.from_arrays([pa.array(keys[some]), pa.array(begin[some].astype(np.int64)), pa.array([frames[i] for i in some], pa.binary())],
                                                     ["id", "start", "ids"])

    return files(spark, folder).mapInArrow(read, "id long, start long, ids binary")


def stored_documents(spark: SparkSession, sf_dir: str, path: str | None = None) -> DataFrame:
    """Writes the ids of all documents and reports, from the files, where each document lies and a checksum of its ids."""
    folder = fresh_path(spark, "tokens")
    write_tokens(documents(spark, sf_dir), folder, path)
    return read_tokens(spark, folder).select(F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                             F.crc32("ids").alias("ids_crc32"))
