"""Seekable zstandard files written and read by Spark, so that they can lie in any store it reaches.

A file is a row of independent frames and a seek table at its end, as in the zstandard project's
seekable format: for each frame its compressed and decompressed size and the low 32 bits of the
XXH64 of its content. Spark's text writer puts a separator after every row. Here the separator is
the character U+A48F, whose UTF-8 bytes are the last three of the format's closing number; after
a frame they are the content of a skippable frame. So every zstandard reader can read the files.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEPARATOR = "꒏"
_SKIP = struct.pack("<II", 0x184D2A50, 3)
_TABLE = 0x184D2A5E
_MAGIC = struct.pack("<I", 0x8F92EAB1)
#: Set if each entry of the seek table has a checksum.
_CHECKSUMS = 0x80


def framed(contents: Iterable[bytes], level: int = 3) -> Iterator[bytes]:
    """The rows of one file: a frame for each content, then the seek table."""
    packer, table = zstandard.ZstdCompressor(level=level), bytearray()
    for content in contents:
        row = packer.compress(content) + _SKIP
        table += struct.pack("<III", len(row) + 3, len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF)
        yield row
    yield struct.pack("<II", _TABLE, len(table) + 9) + table + struct.pack("<IB", len(table) // 12, _CHECKSUMS) + _MAGIC[:1]


class Frames:
    """Reads single frames of a file's bytes."""

    def __init__(self, data: bytes):
        self.data = memoryview(data)
        count, flags = struct.unpack("<IB", self.data[-9:-4])
        if bytes(self.data[-4:]) != _MAGIC or flags != _CHECKSUMS:
            raise ValueError("no seek table at the end of the file")
        self.sizes, self.at = [], [0]
        for packed, size, checksum in struct.iter_unpack("<III", self.data[len(data) - 9 - 12 * count:-9]):
            self.sizes.append((size, checksum))
            self.at.append(self.at[-1] + packed)
        self.reader = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self.sizes)

    def __getitem__(self, i: int) -> bytes:
        """The content of frame i; raises ValueError if it isn't what was written."""
        size, checksum = self.sizes[i]
        content = self.reader.decompress(self.data[self.at[i]:self.at[i + 1]], max_output_size=size) if size else b""
        if len(content) != size or xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {i} is damaged")
        return content


def write_rows(rows: DataFrame, path: str, separator: str = SEPARATOR, **options) -> None:
    """Writes the binary column `value` byte for byte, with the separator after each row."""
    rows.select(F.col("value").cast("string")).write.options(**options).option("lineSep", separator).text(path)


def files(spark: SparkSession, path: str) -> DataFrame:
    """The files of a folder that have content, with their number in the order they were written in."""
    return (spark.read.format("binaryFile").load(path).filter("length > 0")
            .select(F.regexp_extract("path", r"part-(\d+)", 1).cast("long").alias("part"), "content"))
