"""Lines and passages that repeat across the corpus, removed after their first occurrence."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm.tables import documents, in_slots, join_groups, keep, slot
from furlong.llm.words import mix, powers, text_bytes, words
from furlong.session import ship_package

#: Words of the runs that anchor a passage.
ANCHOR = 6
_BASE = 0x9E3779B97F4A7C15


def normalised(line: Column) -> Column:
    """Lower case, with runs of white space, punctuation and symbols as one space: what makes lines equal."""
    return F.trim(F.regexp_replace(F.lower(line), r"[\s\p{P}\p{S}]+", " "))


def _run_hashes(word: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A hash of each run of words, from where it starts and its number of words."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(word * powers(_BASE, len(word) + 1)[:-1])])
    return mix((total[start + size] - total[start]) * powers(pow(_BASE, -1, 2**64), len(word) + 1)[start])


def stretches(word: np.ndarray, first: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts cut into stretches that together hold every window of `least` words, each window in one.

    A window belongs to its anchor, the first of its runs of ANCHOR words with the smallest hash,
    and windows in a row with the same anchor form a stretch. So equal windows have equal anchors,
    and no stretch holds two equal ones. Returns each one's first word, size and anchor's hash.
    """
    n, width = len(word) - least + 1, least - ANCHOR + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    runs = np.zeros(len(word) - ANCHOR + 1, np.uint64)
    for i in range(ANCHOR):
        runs = runs * np.uint64(_BASE) + word[i:i + len(runs)]
    runs = mix(runs)
    low, bits = np.full(n, 2**64 - 1, np.uint64), np.uint64(width.bit_length())
    for i in range(width):
        np.minimum(low, runs[i:i + n] >> bits << bits | np.uint64(i), out=low)
    anchor = np.arange(n) + (low & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    at = np.flatnonzero(np.arange(n) + least <= np.repeat(first[1:], np.diff(first))[:n])
    fresh = np.flatnonzero(np.concatenate([[True], (np.diff(anchor[at]) != 0) | (np.diff(at) != 1)])[:len(at)])
    start, last = at[fresh], at[np.concatenate([fresh[1:], [len(at)]])[:len(fresh)] - 1]
    return start, last - start + least, runs[anchor[start]]


PLACED = "id long, row long, at int, size int, anchor long, hash long"


def _placed(part: pa.RecordBatch, text: np.ndarray, at: np.ndarray, size: np.ndarray, anchor: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([
        part.column(0).take(pa.array(text)), part.column(1).take(pa.array(text)), pa.array(at, pa.int32()), pa.array(size, pa.int32()),
        pa.array(anchor.view(np.int64)), pa.array(hashes.view(np.int64))], ["id", "row", "at", "size", "anchor", "hash"])


def _parts(batches):
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            yield batch.slice(at, 256)


def _stretches(least: int):
    def run(batches):
        for part in _parts(batches):
            word, _, _, first = words(part.column(2))
            start, size, anchor = stretches(word, first, least)
            text = np.searchsorted(first, start, "right") - 1
            yield _placed(part, text, start - first[text], size, anchor, _run_hashes(word, start, size))
    return run


def _windows(least: int):
    """All windows of the listed stretches."""
    def run(batches):
        for part in _parts(batches):
            word, _, _, first = words(part.column(2))
            held = part.column(3)
            text = np.repeat(np.arange(part.num_rows), held.value_lengths().to_numpy())
            at, size, anchor = (x.to_numpy() for x in held.flatten().flatten())
            count = size.astype(np.int64) - least + 1
            which = np.repeat(np.arange(len(at)), count)
            begin = at[which] + np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
            text, size = text[which], np.full(len(which), least)
            yield _placed(part, text, begin, size, anchor[which], _run_hashes(word, first[text] + begin, size))
    return run


def _place() -> Column:
    return F.struct("id", "row", "at")


def _later(found: DataFrame) -> DataFrame:
    """What of these word runs isn't their first occurrence, nor overlaps it: row, first word, word after, first key."""
    begin = F.when(F.col("first.row") == F.col("row"), F.greatest("at", F.col("first.at") + F.col("size"))).otherwise(F.col("at"))
    return found.filter(~_place().eqNullSafe(F.col("first"))).select(
        "row", begin.alias("begin"), (F.col("at") + F.col("size")).alias("end"), F.col("first.id").alias("first_key")).filter("begin < end")


def _equal(placed: DataFrame, name: str) -> DataFrame:
    """Runs that occur more than once, with the first occurrence of each."""
    groups = keep(placed.groupBy("anchor", "hash").agg(F.min(_place()).alias("first"), F.count("*").alias("n")).filter("n > 1"), name)
    return join_groups(placed, groups, ["anchor", "hash"], "n")


def repeated_passages(rows: DataFrame, least: int) -> DataFrame:
    """Every run of `least` or more words that occurs before, wherever it begins and ends.

    Stretches are compared by anchor. Where all with an anchor are equal, so are their windows.
    Otherwise, as at the ends of a shared passage, the windows of each different one are compared.
    """
    placed = keep(rows.select("id", "row", "content").mapInArrow(_stretches(least), PLACED), "stretches")
    anchors = keep(placed.groupBy("anchor").agg(F.min(_place()).alias("first"), F.count("*").alias("n"), F.min("hash").alias("low"), F.max("hash").alias("high"))
                   .filter("n > 1"), "anchors")
    shared = keep(join_groups(in_slots(placed, anchors.select(slot("anchor").alias("slot")), "anchor"), anchors, ["anchor"], "n"), "shared")
    mixed = shared.filter("low != high").drop("first", "n", "low", "high")
    kinds = keep(mixed.groupBy("anchor", "hash").agg(F.min(F.struct("id", "row", "at", "size")).alias("first"), F.count("*").alias("n")), "kinds")
    again = join_groups(mixed, kinds.filter("n > 1"), ["anchor", "hash"], "n").withColumn("first", F.struct("first.id", "first.row", "first.at"))
    ends = keep(kinds.groupBy(F.col("first.row").alias("row")).agg(
        F.collect_list(F.struct("first.at", "first.size", "anchor")).alias("held")), "ends")
    texts = in_slots(rows, ends.select(slot("row").alias("slot")), "row").dropDuplicates(["row"]).join(ends, "row")
    windows = keep(texts.select("id", "row", "content", "held").mapInArrow(_windows(least), PLACED), "windows")
    return _later(shared.filter("low = high")).unionByName(_later(again)).unionByName(_later(_equal(windows, "equal-windows")))


def without_parts(text: str, lines: dict[int, int], runs: list[tuple[int, int, int]], begin: np.ndarray, end: np.ndarray) -> tuple[str, list[dict]]:
    """The text without the numbered lines and runs of words, and where they were.

    Words begin and end at these characters. A line that loses all of its words goes whole.
    """
    key = np.full(len(begin), -1, np.int64)
    gone = np.zeros(len(begin), bool)
    for a, b, first in sorted(runs, key=lambda x: -x[2]):  # the smallest key last, so that it stays
        key[a:b], gone[a:b] = first, True
    at, word, left, cut = 0, 0, [], []
    for i, line in enumerate(text.split("\n")):
        stop, after = at + len(line), int(np.searchsorted(begin, at + len(line)))
        mine = gone[word:after]
        if i in lines or len(mine) and mine.all():
            cut.append({"start": at, "length": len(line), "first_key": lines[i] if i in lines else int(key[word:after].min())})
        elif mine.any():
            turns = (word + np.flatnonzero(np.diff(np.concatenate([[False], mine, [False]]).astype(np.int8)))).tolist()
            kept, here = [], at
            for a, b in zip(turns[::2], turns[1::2]):
                low, high = (int(begin[a]), int(begin[b])) if b < after else (int(end[a - 1]), stop)
                kept.append(text[here:low])
                cut.append({"start": low, "length": high - low, "first_key": int(key[a:b].min())})
                here = high
            left.append("".join(kept) + text[here:stop])
        else:
            left.append(line)
        at, word = stop + 1, after
    return "\n".join(left), cut


CUT = "id long, content string, removed array<struct<start: long, length: long, first_key: long>>"
REMOVED = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("first_key", pa.int64())]))


def _cut(batches):
    for part in _parts(batches):
        _, begin, end, first = words(part.column(1))
        raw, at = text_bytes(part.column(1))
        before = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])  # characters before each byte
        texts, spans = [], []
        for i, (text, gone) in enumerate(zip(part.column(1).to_pylist(), part.column(2).to_pylist())):
            mine = slice(first[i], first[i + 1])
            lines = {x["begin"]: x["first_key"] for x in gone or [] if x["end"] is None}
            runs = [(x["begin"], x["end"], x["first_key"]) for x in gone or [] if x["end"] is not None]
            left, cut = without_parts(text, lines, runs, before[begin[mine]] - before[at[i]], before[end[mine]] - before[at[i]])
            texts.append(left)
            spans.append(cut)
        yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string()), pa.array(spans, REMOVED)], ["id", "content", "removed"])


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = 8, least_run: int = 20) -> DataFrame:
    """Each text without the lines and passages that an earlier document, or the text itself before, already has.

    Lines of `least_words` or more words are compared whole, as `normalised`. Passages are runs of
    `least_run` or more words, wherever in a line they begin or end and over line breaks; their
    words are equal but for the case of A-Z. The first occurrence is the one with the smallest
    key, then the smallest offset. Returns a row per input row: key, text (what is left, its lines
    joined as before), n_removed, and removed: (start, length, first_key) of each removed line or
    part of a line, in characters of the original text, in order. A null text stays null and one
    that repeats as a whole becomes empty. Identical rows count as one document; rows that only
    share a key are told apart. Other columns don't matter.

    Only digests and places are shuffled, and the texts that lose something or hold an end of a
    shared passage; a filter table of bounded size leaves out the rest.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("content")).withColumn(
        "row", F.xxhash64("id", "content"))
    lines = (rows.select("id", "row", F.posexplode(F.split("content", "\n", -1)).alias("line", "words"))
             .withColumn("words", normalised(F.col("words")))
             .filter(F.size(F.split("words", " ")) >= least_words)
             .select("id", "row", "line", F.xxhash64("words").alias("h1"), F.xxhash64(F.lit(1), "words").alias("h2")))
    lines = keep(lines, "lines")
    place = F.struct("id", "row", "line")
    groups = keep(lines.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1"), "repeats")
    again = join_groups(in_slots(lines, groups.select(slot("h1").alias("slot")), "h1"), groups, ["h1", "h2"], "n")
    whole_lines = again.filter(~place.eqNullSafe(F.col("first"))).select(
        "row", F.col("line").alias("begin"), F.lit(None).cast("int").alias("end"), F.col("first.id").alias("first_key"))
    gone = keep(whole_lines.unionByName(repeated_passages(rows, least_run)).groupBy("row").agg(
        F.collect_set(F.struct("begin", "end", "first_key")).alias("gone")), "removed")
    slots = gone.select(slot("row").alias("slot"))
    cut = (in_slots(rows.filter("content is not null"), slots, "row").join(gone, "row", "left").select("id", "content", "gone")
           .mapInArrow(_cut, CUT))
    whole = in_slots(rows, slots, "row", outside=True).unionByName(in_slots(rows.filter("content is null"), slots, "row"))
    none = F.expr("cast(array() as array<struct<start: long, length: long, first_key: long>>)")
    return cut.unionByName(whole.select("id", "content", none.alias("removed"))).select(
        F.col("id").alias(key), F.col("content").alias(text), F.size("removed").cast("long").alias("n_removed"), "removed")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the lines and passages that earlier ones have."""
    return without_repeats(documents(spark, sf_dir))
