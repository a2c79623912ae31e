"""Near-duplicate documents by circulant MinHash, with every link confirmed on whole shingle sets."""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm.tables import components, documents, in_slots, join_groups, keep, slot
from furlong.llm.words import mix, shingle_sets
from furlong.session import ship_package

#: Bands and the coordinates in each: two sets of similarity 0.8 share no band once in 40,000 times.
BANDS, ROWS = 45, 7
#: Sets are seen as bits of a vector this long while they are permuted.
UNIVERSE = 1 << 20
#: Documents compared with each other at a time, at most, and the bytes of their texts.
BLOCK, BLOCK_BYTES = 512, 8 << 20


@cache
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    """The permutation that scatters the bits, and row i of the other one's shifts from i on."""
    rng = np.random.default_rng(2021)
    first, second = rng.permutation(UNIVERSE), rng.permutation(UNIVERSE).astype(np.int32)
    ring = np.concatenate([second, second[:BANDS * ROWS]])
    return first, np.lib.stride_tricks.sliding_window_view(ring, BANDS * ROWS)


def signatures(value: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Coordinate k of a set is its smallest value under the second permutation shifted by k."""
    scatter, shifts = _permutations()
    at = scatter[(value >> np.uint64(44)).astype(np.int64)]
    out = np.full((len(begin) - 1, BANDS * ROWS), UNIVERSE, np.int32)
    for i in np.flatnonzero(np.diff(begin)):
        for a in range(begin[i], begin[i + 1], 256):
            np.minimum(out[i], shifts[at[a:min(a + 256, begin[i + 1])]].min(0), out=out[i])
    return out


def _describe(width: int):
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                value, begin = shingle_sets(part.column(2), width)
                size = np.diff(begin)
                full = np.flatnonzero(size)
                total = lambda x: np.add.reduceat(x, begin[:-1][full]) if len(full) else np.zeros(0, np.uint64)
                digest = np.stack([total(value), total(mix(value))], 1).astype(">u8").tobytes()
                sign = signatures(value, begin)[full].reshape(len(full), BANDS, ROWS)
                key = np.arange(BANDS, dtype=np.uint64)[None].repeat(len(full), 0)
                for r in range(ROWS):
                    key = mix(key * np.uint64(0x9E3779B97F4A7C15) + sign[:, :, r].astype(np.uint64))
                where = np.full(part.num_rows, -1)
                where[full] = np.arange(len(full))
                yield pa.RecordBatch.from_arrays([
                    part.column(0), part.column(1), pa.array(size, pa.int64()),
                    pa.array([digest[16 * k:16 * k + 16] if k >= 0 else None for k in where], pa.binary()),
                    pa.array([key[k].view(np.int64) if k >= 0 else None for k in where], pa.list_(pa.int64())),
                ], ["id", "mark", "n_shingles", "digest", "bands"])
    return run


def links_in(ids: np.ndarray, value: np.ndarray, begin: np.ndarray, sides: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join the documents of a block as all of its links would, each confirmed on whole sets.

    With two sides, only pairs across them count. Signatures put likely pairs first and leave out
    those whose estimate lies over five standard deviations below the threshold; a pair that earlier
    links already join isn't compared.
    """
    sign, n = signatures(value, begin), len(ids)
    size, parent, found = np.diff(begin), list(range(n)), []
    floor = percent / 100 - 5.2 * (percent / 100 * (1 - percent / 100) / (BANDS * ROWS)) ** 0.5
    across = sides.min() != sides.max()

    def top(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    pairs = []
    for i in range(n - 1):
        rest = np.arange(i + 1, n)
        rest = rest[(100 * np.minimum(size[rest], size[i]) >= percent * np.maximum(size[rest], size[i]))
                    & ((sides[rest] != sides[i]) | (not across))]
        alike = (sign[rest] == sign[i]).mean(1)
        pairs += [(-s, i, j) for s, j in zip(alike[alike >= floor].tolist(), rest[alike >= floor].tolist())]
    for _, i, j in sorted(pairs):
        if top(i) != top(j):
            a, b = value[begin[i]:begin[i + 1]], value[begin[j]:begin[j + 1]]
            both = np.concatenate([a, b])
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            if 100 * shared >= percent * (len(a) + len(b) - shared):
                parent[top(j)] = top(i)
                found.append((int(ids[i]), int(ids[j])))
    return found


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Each document's group of near copies.

    Documents are linked when their sets of distinct `width`-word shingles have at least
    `percent` percent of their union in common; a group is all that links reach. Returns a row
    per input row: key, n_shingles, component_id (the group's smallest key) and kept (the row
    whose key that is). A text of fewer words is one shingle; null and blank texts have none
    and stay alone. Rows that repeat a key are each grouped by their own text. Other columns
    don't matter.

    Equal sets are merged first, so only different ones are compared. Documents that share a
    band meet through the band's first set. A group joined so that is too large for one task is
    compared with one of its members; what that settles is left out and the rest goes on.
    """
    ship_package(docs.sparkSession)
    plain = docs.select(F.col(key).cast("long").alias("id"), F.xxhash64(F.col(text).cast("string")).alias("mark"), F.col(text).cast("string").alias("text"))
    rows = keep(plain.mapInArrow(_describe(width), "id long, mark long, n_shingles long, digest binary, bands array<long>"), "shingles")
    one = F.min(F.struct(F.isnull("id").alias("unnamed"), "id", "mark", "bands"))
    sets = keep(rows.filter("digest is not null").groupBy("digest").agg(one.alias("one"), F.count("*").alias("k"))
                .select("digest", "k", "one.*").withColumn("node", F.monotonically_increasing_id()), "sets")
    banded = sets.select("node", F.explode("bands").alias("band"))
    shared = keep(banded.groupBy("band").agg(F.min("node").alias("lead"), F.count("*").alias("k")).filter("k > 1"), "bands")
    rough = components(join_groups(banded, shared, ["band"], "k").select(F.col("node").alias("a"), F.col("lead").alias("b")))
    wanted = keep(rough.join(sets.select("node", F.col("id").alias("first"), F.col("mark").alias("first_mark")), "node"), "rough")
    # The filter only spares most texts the way to other tasks; at worst all of them go once.
    texts = in_slots(plain, wanted.select(slot("first_mark").alias("slot")), "mark").join(wanted, (F.col("mark") == F.col("first_mark")) & F.col("id").eqNullSafe(F.col("first"))).groupBy("node", "component").agg(F.first("text").alias("text"))
    fine = components(_links(keep(texts.withColumn("outside", F.lit(True)), "compared"), width, percent))
    grouped = keep(sets.select("digest", "k", "id", "node").join(fine, "node", "left").withColumn("component", F.coalesce("component", "node")), "grouped")
    least = keep(grouped.groupBy("component").agg(F.min("id").alias("component_id"), F.count("*").alias("n")), "least")
    named = keep(join_groups(grouped, least, ["component"], "n").select("digest", "k", "component_id"), "named")
    found = join_groups(rows.filter("digest is not null").select("id", "n_shingles", "digest"), named, ["digest"], "k")
    alone = rows.filter("digest is null").select("id", "n_shingles", F.col("id").alias("component_id"))
    return found.select("id", "n_shingles", "component_id").unionByName(alone).select(
        F.col("id").alias(key), "n_shingles", "component_id", F.expr("id <=> component_id").alias("kept"))


def _links(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Confirmed links that join each rough group as all of its links would.

    Groups that fit into one task are compared there. Each larger one is compared with one of its
    members, the lead. The distance 1 - similarity obeys the triangle inequality, so a member
    linked to the lead needs no further look unless it is so far from it that members outside may
    be within reach. Once a turn no longer settles half of the rows, the rest meets block by block.
    """
    found, before = [], None
    while True:
        groups = keep(texts.groupBy("component").agg(
            F.count("*").alias("k"), F.sum(F.octet_length("text").cast("long")).alias("bytes"), F.min(F.struct(~F.col("outside"), "node"))["node"].alias("lead")).select(
            "component", "k", "lead", F.ceil(F.greatest(F.col("k") / (BLOCK // 2), F.col("bytes") / (BLOCK_BYTES // 2))).cast("int").alias("parts")), "groups")
        left = groups.filter("parts > 2").agg(F.sum("k")).first()[0] or 0
        dealt = join_groups(texts, groups, ["component"], "k").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
        if not left or before and 2 * left > before:
            return _union(found + [_blocks(dealt, width, percent)])
        found.append(keep(_blocks(dealt.filter("parts <= 2"), width, percent), "links"))
        large, before = dealt.filter("parts > 2"), left
        leads = keep(large.filter("node = lead").select("component", "parts", "text"), "leads").select(
            "component", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "text")
        measured = keep(large.select("component", "part", "node", "lead", "text").groupBy("component", "part").cogroup(leads.groupBy("component", "part"))
                        .applyInPandas(_against(width, percent), "component long, node long, lead long, linked boolean, distance double"), "distances")
        found.append(measured.filter("linked and node != lead").select(F.col("node").alias("a"), F.col("lead").alias("b")))
        # Groups with members outside, and the least distance of those.
        open_ = keep(measured.groupBy("component").agg(F.min(F.expr("if(linked, null, distance)")).alias("nearest"), F.count("*").alias("k")).filter("nearest is not null"), "open")
        rest = join_groups(measured, open_, ["component"], "k").filter(
            (F.col("node") != F.col("lead")) & (~F.col("linked") | (F.col("distance") + (1 - percent / 100) + 1e-9 >= F.col("nearest"))))
        texts = keep(texts.select("node", "component", "text").join(rest.select("node", (~F.col("linked")).alias("outside")), "node"), "compared")


def _union(tables: list[DataFrame]) -> DataFrame:
    out = tables[0]
    for table in tables[1:]:
        out = out.unionByName(table)
    return out


def _against(width: int, percent: int):
    """Measures one part of a group against the group's lead."""
    def run(part: pd.DataFrame, lead: pd.DataFrame) -> pd.DataFrame:
        if part.empty:
            return pd.DataFrame({"component": [], "node": [], "lead": [], "linked": [], "distance": []})
        value, begin = shingle_sets(pa.array([*part["text"], lead["text"].iloc[0]], pa.large_string()), width)
        last = value[begin[-2]:]
        inside = np.concatenate([[0], np.cumsum(last[np.minimum(np.searchsorted(last, value), len(last) - 1)] == value)])
        shared = np.diff(inside[begin])[:-1]
        union = np.diff(begin)[:-1] + len(last) - shared
        return part[["component", "node", "lead"]].assign(linked=100 * shared >= percent * union, distance=1 - shared / union)
    return run


def _blocks(dealt: DataFrame, width: int, percent: int) -> DataFrame:
    """Confirmed links within each group, block against block."""
    blocks = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "component", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y"), "part", "node", "text")

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("node")
        value, begin = shingle_sets(pa.array(frame["text"], pa.large_string()), width)
        return pd.DataFrame(links_in(frame["node"].to_numpy(), value, begin, frame["part"].to_numpy(), percent), columns=["a", "b"])

    return blocks.groupBy("component", "x", "y").applyInPandas(compare, "a long, b long")


def linked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near copies among all documents, on four-word shingles."""
    return near_copies(documents(spark, sf_dir), width=4)
