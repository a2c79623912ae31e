"""ARC web archives, versions 1 and 2, converted to WARC."""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm.frames import files, write_rows
from furlong.llm.tables import in_slots, join_groups, keep, slot
from furlong.session import fresh_path, ship_package

#: Fields of a record's header line in each version of the format, between single spaces.
FIELDS = {
    1: ["url", "ip", "date", "type", "length"],
    2: ["url", "ip", "date", "type", "result", "checksum", "location", "offset", "file", "length"],
}
#: Payloads of fewer bytes are always stored in full.
LEAST_REVISIT = 100
RECORD = "record_id string, kind string, uri string, ip string, date string, type string, truncated boolean, http binary, payload binary, bytes long, digest string"


def arc_records(data: bytes) -> Iterator[dict]:
    """The records of one archive's bytes, gzipped or not, beginning with the archive's own description.

    A record is its header line, as many bytes as the line declares, and a line break. A declared
    length beyond the archive's end gives what there is, marked as truncated. So does a header line
    without a length: where its record ends can't be told, so all that follows is its content.
    Data that doesn't begin with a version block raises ValueError.
    """
    data = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
    at, version, archive = 0, 1, ""
    while at < len(data):
        if data[at:at + 1] in b"\r\n":
            at += 1
            continue
        end = data.find(b"\n", at)
        line = data[at:end if end >= 0 else len(data)].decode("utf-8", "replace").rstrip("\r")
        first = not archive
        if first:
            if not line.startswith("filedesc://") or end < 0:
                raise ValueError("an archive begins with its version block")
            archive, version = line.split(" ")[0][11:], 2 if data[end + 1:end + 2] == b"2" else 1
        names = FIELDS[1 if first else version]
        field = dict.fromkeys(names, "") | dict(zip(names, line.rsplit(" ", len(names) - 1)))
        end = end if end >= 0 else len(data)
        length = int(field["length"]) if re.fullmatch(r"[0-9]+", field["length"]) else len(data)
        body = data[end + 1:end + 1 + length]
        http, payload = b"", body
        if field["url"].startswith("http") and body.startswith(b"HTTP/"):
            cut = re.search(rb"\r?\n\r?\n", body)
            http, payload = (body[:cut.end()], body[cut.end():]) if cut else (body, b"")
        d = (re.sub(r"\D", "", field["date"]) + "00000101000000"[len(field["date"]):])[:14]
        yield {"record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive} {at} {line}')}",
               "kind": "warcinfo" if first else "response" if http else "resource", "uri": field["url"], "ip": field["ip"],
               "date": f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z", "type": field["type"], "truncated": len(body) < length,
               "http": http, "payload": payload, "bytes": len(payload), "digest": hashlib.sha256(payload).hexdigest()}
        at = end + 1 + length


def converted(archives: DataFrame, order: Column, content: str = "content") -> DataFrame:
    """Every record of ARC archives, a binary column of whole files, as a WARC record.

    Identifiers are made from a record's place in its archive, so a task that runs again makes the
    same ones. Version blocks become `warcinfo`, HTTP answers `response`, others `resource`. Of
    responses with equal payloads of LEAST_REVISIT bytes or more, the first by `order`, an
    expression over the records' columns, stays one; the others become `revisit` and refer to it.
    Null archives hold nothing. Returns the records' columns with refers_to, first_uri and first_date.
    """
    ship_package(archives.sparkSession)

    def parse(batches):
        schema = None
        for batch in batches:
            for data in batch.column(0):
                if data.is_valid and len(found := list(arc_records(data.as_py()))):
                    for at in range(0, len(found), 256):
                        made = pa.RecordBatch.from_pylist(found[at:at + 256], schema)
                        schema = made.schema
                        yield made

    # Written, so that each archive is parsed once.
    records = keep(archives.select(F.col(content)).mapInArrow(parse, RECORD), "arc-records")
    may = (F.col("kind") == "response") & (F.col("bytes") >= LEAST_REVISIT)
    groups = keep(records.filter(may).select("digest", F.struct(order.alias("o"), "record_id", "uri", "date").alias("me"))
                  .groupBy("digest").agg(F.min("me").alias("first"), F.count("*").alias("n")).filter("n > 1"), "payloads")
    slots = groups.select(slot("digest").alias("slot"))
    shared = records.filter(may).join(F.broadcast(slots.distinct()), slot("digest") == F.col("slot"), "left_semi")
    known = join_groups(shared, groups, ["digest"], "n").select(*records.columns, "first")
    alone = shared.join(groups.select("digest"), "digest", "left_anti").select(*records.columns)
    none = F.lit(None).cast(groups.schema["first"].dataType)
    rest = records.filter(~may).unionByName(in_slots(records.filter(may), slots, "digest", outside=True)).unionByName(alone)
    again = F.col("first.record_id") != F.col("record_id")
    return known.unionByName(rest.withColumn("first", none)).select(
        *[c for c in records.columns if c != "kind"], F.when(again, "revisit").otherwise(F.col("kind")).alias("kind"),
        F.when(again, F.col("first.record_id")).alias("refers_to"), F.when(again, F.col("first.uri")).alias("first_uri"),
        F.when(again, F.col("first.date")).alias("first_date"))


def write_warc(records: DataFrame, folder: str) -> None:
    """Writes records as WARC 1.1 files into a new folder, each record gzipped for itself, so that
    readers can start at any. Revisits keep their HTTP header only."""
    revisit = F.col("kind") == "revisit"
    body = F.concat("http", F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    head = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.col("kind")), line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        line("WARC-Date", F.col("date")), line("WARC-Target-URI", F.when(F.col("kind") != "warcinfo", F.col("uri"))),
        line("WARC-Filename", F.when(F.col("kind") == "warcinfo", F.substring_index("uri", "filedesc://", -1))),
        line("WARC-IP-Address", F.when(F.col("kind") != "warcinfo", F.col("ip"))), line("WARC-Truncated", F.when(F.col("truncated"), "unspecified")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")), line("WARC-Refers-To", F.concat(F.lit("<"), "refers_to", F.lit(">"))),
        line("WARC-Refers-To-Target-URI", F.col("first_uri")), line("WARC-Refers-To-Date", F.col("first_date")),
        line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("X-Payload-Length", F.col("bytes").cast("string")),
        line("Content-Type", F.when(F.octet_length("http") > 0, "application/http; msgtype=response").otherwise(F.col("type"))),
        line("Content-Length", F.octet_length(body).cast("string")), F.lit("\r\n"))
    value = F.concat(F.encode(head, "UTF-8"), body, F.lit(b"\r\n\r\n")).alias("value")
    write_rows(records.select(value).mapInArrow(_members, "value binary"), folder, "\0")


def _members(batches):
    """Each record as a gzip member without its last byte, which is the separator that Spark's writer adds.

    A member ends in its content's length, lowest byte first, so the last byte is 0 below 16 MB.
    Longer records get an empty member after them, which ends in 0 too.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, 64):
            packed = [gzip.compress(x.as_py(), 6, mtime=0) for x in batch.column(0).slice(at, 64)]
            packed = [x[:-1] if x[-1] == 0 else x + gzip.compress(b"", mtime=0)[:-1] for x in packed]
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], ["value"])


def warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Each record's named fields, in lower case, and its block, from one file's bytes, unpacked one by one."""
    stream = io.BytesIO(data)
    with gzip.open(stream) if data[:2] == b"\x1f\x8b" else stream as file:
        while file.readline():  # the version
            fields = {}
            while line := file.readline().rstrip(b"\r\n").decode():
                name, value = line.split(": ", 1)
                fields[name.lower()] = value
            yield fields, file.read(int(fields["content-length"]))
            file.read(4)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of such a folder: record_id, kind, uri, date, refers_to, http, payload, bytes and digest.

    The last two are those of the full payload, for revisits too. Digests are checked against the payloads.
    """
    ship_package(spark)
    schema = "record_id string, kind string, uri string, date string, refers_to string, http binary, payload binary, bytes long, digest string"

    def parse(batches):
        for batch in batches:
            for data in batch.column(1):
                held = []
                for fields, block in warc_records(data.as_py()):
                    cut = re.search(rb"\r?\n\r?\n", block) if fields["content-type"].startswith("application/http") else None
                    http, payload = (block[:cut.end()], block[cut.end():]) if cut else (b"", block)
                    digest = fields["warc-payload-digest"].removeprefix("sha256:")
                    if fields["warc-type"] != "revisit" and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"record {fields['warc-record-id']} is damaged")
                    held.append((fields["warc-record-id"].strip("<>"), fields["warc-type"], fields.get("warc-target-uri"), fields["warc-date"],
                                 fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None, http, payload, int(fields["x-payload-length"]), digest))
                    if len(held) == 256:
                        yield _batch(held)
                        held = []
                if held:
                    yield _batch(held)

    return files(spark, folder).mapInArrow(parse, schema)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string()] * 5 + [pa.binary()] * 2 + [pa.int64(), pa.string()]
    names = ["record_id", "kind", "uri", "date", "refers_to", "http", "payload", "bytes", "digest"]
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)


def stored_responses(archives: DataFrame, header: str = "X-Page-Id") -> DataFrame:
    """Converts archives whose responses carry a page's number in an HTTP header, and reads the WARC files back.

    Returns a row per response: page_id, payload_bytes, payload_digest, record_type (response or
    revisit) and refers_to, the page whose equal payload is stored in full: the smallest, or one
    without a number if no other has it.
    """
    page = F.regexp_extract(F.decode("http", "UTF-8"), header + r": (-?\d+)", 1).try_cast("long")
    folder = fresh_path(archives.sparkSession, "warc")
    write_warc(converted(archives, F.struct(F.isnull(page), page)), folder)
    read = keep(read_warc(archives.sparkSession, folder).filter("kind in ('response', 'revisit')").select(
        page.alias("page_id"), F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"), F.col("kind").alias("record_type"),
        "record_id", "refers_to"), "records")
    revisits = read.filter("record_type = 'revisit'").withColumnRenamed("refers_to", "first")
    firsts = keep(revisits.groupBy("first").count().join(read.select(F.col("record_id").alias("first"), F.col("page_id").alias("refers_to")), "first"), "firsts")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return join_groups(revisits, firsts, ["first"], "count").select(columns).unionByName(
        read.filter("record_type = 'response'").select(*columns[:4], F.lit(None).cast("long").alias("refers_to")))
