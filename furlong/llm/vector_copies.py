"""Near-duplicate vectors, found by a forest of random splits and confirmed in double precision."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm.tables import components, join_groups, keep
from furlong.session import ship_package

#: Vectors compared with each other at a time, at most: those of a leaf, or of two blocks of a group.
LEAF = 2048
#: Levels that are split in one pass, and vectors of a cell that the splits are fitted on, about.
LEVELS, SAMPLE = 6, 8192
#: Share of a cell's vectors on each side of the middle that go both ways.
SPILL = 0.06
#: Vectors are kept as bytes in the forest, which changes a cosine by less than this.
ROUNDING = 0.01
CELL = ["tree", "size", "cell"]


def unit(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All components, scaled to length 1 by vector, where each vector begins, and which can be compared at all."""
    begin = np.concatenate([[0], np.cumsum(vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).astype(np.int64)
    value = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).copy()
    long = np.flatnonzero(np.diff(begin))
    good, scale = np.zeros(len(vectors), bool), np.ones(len(vectors))
    if len(long):
        # By the largest component first, so that squares neither overflow nor vanish.
        most = np.maximum.reduceat(np.abs(value), begin[long])
        good[long] = np.isfinite(most) & (most > 0)
        scale[long] = np.where(good[long], most, 1)
        with np.errstate(invalid="ignore"):
            value /= np.repeat(scale, np.diff(begin))
        length = np.sqrt(np.add.reduceat(value * value, begin[long]))
        scale[long] = np.where(good[long], length, 1)
        value /= np.repeat(np.where(good, scale, 1), np.diff(begin))
    return value, begin, good


def _small(batches):
    """Comparable vectors as bytes."""
    for batch in batches:
        value, begin, good = unit(batch.column(1))
        rows = np.flatnonzero(good)
        held = []
        for i in rows:
            v = value[begin[i]:begin[i + 1]]
            held.append(np.rint(v * (127 / np.abs(v).max())).astype(np.int8).tobytes())
        size = np.diff(begin)[rows]
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(size, pa.int32()), pa.array(held, pa.binary())], ["row", "size", "v"])


def _levels(n: int) -> int:
    """Splits after which the cells of n vectors hold LEAF at most, as a rule."""
    return max(0, math.ceil(math.log(max(n, 1) / LEAF) / -math.log(0.5 + SPILL) + 0.25))


def _floats(column, size: int) -> np.ndarray:
    v = np.frombuffer(b"".join(column), np.int8).reshape(-1, size).astype(np.float32)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _sides(v: np.ndarray, row: np.ndarray, tree: int, cell: int) -> np.ndarray:
    """Where vectors lie along the random direction that splits a cell. The row's number tells equal ones apart."""
    direction = np.random.default_rng([tree, cell]).standard_normal(v.shape[1]).astype(np.float32)
    spread = (row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ np.uint64(cell)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(40)
    return v @ direction + spread.astype(np.float32) * np.float32(1e-5 / 2**24)


def _fit(frame: pd.DataFrame) -> pd.DataFrame:
    """The bounds of a cell's splits, LEVELS deep at most: a vector up to the upper one goes left, from the lower one right."""
    tree, size, cell, n = (int(frame[c].iloc[0]) for c in [*CELL, "n"])
    levels = min(LEVELS, _levels(n))
    cells, bounds = {cell: (_floats(frame["v"], size), frame["row"].to_numpy())}, []
    for _ in range(levels):
        below = {}
        for at in sorted(cells):
            v, row = cells[at]
            side = _sides(v, row, tree, at)
            low, high = np.quantile(side, [0.5 - SPILL, 0.5 + SPILL]) if len(side) else (0.0, 0.0)
            bounds += [float(low), float(high)]
            for child, there in ((2 * at, side <= high), (2 * at + 1, side >= low)):
                below[child] = (v[there], row[there])
        cells = below
    return pd.DataFrame({"tree": [tree], "size": [size], "cell": [cell], "bounds": [bounds]})


def _split(batches):
    """Moves vectors down to the cells that their cell was split into; some go to several."""
    for batch in batches:
        frame = batch.to_pandas()
        whole = frame["bounds"].isna()
        if whole.any():
            yield pa.RecordBatch.from_pandas(frame.loc[whole, ["row", "v", *CELL]], preserve_index=False)
        for (tree, size, cell), part in frame[~whole].groupby(CELL):
            bounds = np.array(part["bounds"].iloc[0], np.float32).reshape(-1, 2)
            v, row, data = _floats(part["v"], size), part["row"].to_numpy(), part["v"].to_numpy()
            cells, done = {int(cell): np.arange(len(part))}, 0
            while done < len(bounds):
                below = {}
                for at, (low, high) in zip(sorted(cells), bounds[done:done + len(cells)]):
                    mine = cells[at]
                    side = _sides(v[mine], row[mine], tree, at)
                    below[2 * at], below[2 * at + 1] = mine[side <= high], mine[side >= low]
                done += len(cells)
                cells = below
            for at, mine in cells.items():
                if len(mine):
                    yield pa.RecordBatch.from_arrays([pa.array(row[mine]), pa.array(data[mine], pa.binary()), pa.array(np.full(len(mine), tree, np.int32)),
                                                      pa.array(np.full(len(mine), size, np.int32)), pa.array(np.full(len(mine), at))], ["row", "v", *CELL])


def _trees(n: int, cosine: float, recall: float) -> int:
    """How many trees find a pair of the least similarity with the wanted probability.

    A split parts two vectors if the middle lies between them and neither is near it. Along a
    random direction their distance is normal, as are vectors around the middle.
    """
    apart = math.sqrt(max(2 - 2 * cosine, 1e-9))
    band = 2 * SPILL * math.sqrt(2 * math.pi) / apart
    density = math.exp(-band * band / 2) / math.sqrt(2 * math.pi)
    parted = 2 * apart * (density - band * math.erfc(band / math.sqrt(2)) / 2) / math.sqrt(2 * math.pi)
    together = (1 - min(parted, 0.5)) ** _levels(n)
    return 1 if together >= recall else math.ceil(math.log(1 - recall) / math.log(1 - together))


def groups_in(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric table of links, the first row that links lead to."""
    some = np.flatnonzero(linked.sum(1) > linked.diagonal())
    label = np.arange(len(linked))
    if len(some):
        mine, first = linked[np.ix_(some, some)], np.arange(len(some), dtype=np.int16)
        mine[np.arange(len(some)), np.arange(len(some))] = True
        while True:
            least = np.where(mine, first[None], np.int16(len(some))).min(1)
            least = np.minimum(least, least[least])
            if (least == first).all():
                break
            first = least
        label[some] = some[first]
    return label


def _meet(cosine: float):
    """Links the vectors of a leaf that seem near each other, as few as join them."""
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        row, v = frame["row"].to_numpy(), _floats(frame["v"], int(frame["size"].iloc[0]))
        first = groups_in(v @ v.T >= cosine - ROUNDING)
        mine = np.flatnonzero(first != np.arange(len(first)))
        return pd.DataFrame({"a": row[mine], "b": row[first[mine]]})
    return run


def _leaves(points: DataFrame, trees: int) -> DataFrame:
    """Every vector in the leaves that it falls into, LEAF vectors at most in each."""
    cells = points.select("row", "v", F.explode(F.sequence(F.lit(1), F.lit(trees))).alias("tree"), "size", F.lit(1).cast("long").alias("cell"))
    while True:
        large = keep(cells.groupBy(CELL).agg(F.count("*").alias("n")).filter(F.col("n") > LEAF), "cells")
        if not large.head(1):
            return cells
        drawn = join_groups(cells, large, CELL, "n").filter(F.pmod(F.xxhash64("row", "tree"), F.lit(1 << 30)) < F.lit(SAMPLE * (1 << 30)) / F.col("n"))
        splits = keep(drawn.groupBy(CELL).applyInPandas(_fit, "tree int, size int, cell long, bounds array<float>"), "splits")
        cells = cells.join(splits, CELL, "left").mapInArrow(_split, "row long, v binary, tree int, size int, cell long")


def _confirm(cosine: float):
    """Compares the two sides of each group in double precision: a row's links, and the first row that they lead to."""
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, part in frame.sort_values("row").groupby("group"):
            value, begin, _ = unit(pa.array(part["vector"], pa.list_(pa.float64())))
            v, side = value.reshape(len(part), -1), part["side"].to_numpy()
            linked = v @ v.T >= cosine
            if part["x"].iloc[0] != part["y"].iloc[0]:
                linked &= side[:, None] != side[None]
            linked[np.arange(len(part)), np.arange(len(part))] = False
            row = part["row"].to_numpy()
            out.append(pd.DataFrame({"row": row, "to": row[groups_in(linked)], "links": linked.sum(1)}))
        return pd.concat(out)
    return run


def _compared(rows: DataFrame, rough: DataFrame, cosine: float) -> DataFrame:
    """The links within each group, by row and block of others: row, links and a row that they lead to."""
    sizes = keep(rough.groupBy("component").agg(F.count("*").alias("n")), "sizes")
    members = join_groups(rough, sizes, ["component"], "n").join(rows, F.col("node") == F.col("row")).select(
        "row", F.col("vector").cast("array<double>").alias("vector"), F.col("component").alias("group"), "n")
    small = members.filter(F.col("n") <= LEAF)
    bags = -(-(sizes.filter(F.col("n") <= LEAF).agg(F.sum("n")).first()[0] or 1) // LEAF)
    work = small.select("row", "vector", "group", F.pmod(F.xxhash64("group"), F.lit(bags)).alias("bag"), F.lit(0).alias("x"), F.lit(0).alias("y"), F.lit(True).alias("side"))
    kind = "row long, to long, links long"
    if not sizes.filter(F.col("n") > LEAF).head(1):
        return keep(work.groupBy("bag", "x", "y").applyInPandas(_confirm(cosine), kind), "links")

    # Two vectors within half the allowed angle of their group's middle are linked for certain. Only the others are compared, block by block.
    length = lambda v: F.sqrt(F.aggregate(v, F.lit(0.0), lambda a, x: a + x * x))
    scaled = lambda v: F.transform(v, lambda x: x / length(v))
    large = keep(members.filter(F.col("n") > LEAF).withColumn("unit", scaled(F.transform("vector", lambda x: x / F.array_max(F.transform("vector", F.abs))))), "large")
    middle = (large.select("group", F.posexplode("unit")).groupBy("group", "pos").agg(F.sum("col").alias("x")).groupBy("group")
              .agg(F.sort_array(F.collect_list(F.struct("pos", "x")))["x"].alias("middle")).join(sizes, F.col("group") == F.col("component")).drop("component"))
    near = F.aggregate(F.zip_with("unit", scaled(F.col("middle")), lambda a, b: a * b), F.lit(0.0), lambda a, x: a + x) >= math.cos(math.acos(cosine) / 2) + 1e-9
    placed = keep(join_groups(large.drop("n"), keep(middle, "middles"), ["group"], "n").select("row", "vector", "group", near.alias("near")), "placed")
    counts = placed.groupBy("group").agg(F.count_if("near").alias("inside"), F.count_if(~F.col("near")).alias("outside"), F.min(F.expr("if(near, row, null)")).alias("first"),
                                         F.count("*").alias("n"))
    half = LEAF // 2
    dealt = join_groups(placed, keep(counts, "counts"), ["group"], "n").withColumn("parts_in", F.expr(f"cast(ceil(inside / {half}) as int)")).withColumn(
        "parts_out", F.expr(f"cast(ceil(outside / {half}) as int)")).withColumn("part", F.expr("cast(pmod(xxhash64(row), if(near, parts_in, parts_out)) as int)"))
    # Blocks outside are numbered from 0, those near the middle from -1 down.
    meets = F.expr("""if(near, transform(sequence(0, parts_out), i -> struct(i as x, -1 - part as y, false as side)),
        concat(transform(sequence(0, parts_out), i -> struct(least(i, part) as x, greatest(i, part) as y, i >= part as side)),
               transform(sequence(1, parts_in + 1), i -> struct(part as x, -i as y, true as side))))""")
    blocks = dealt.select("row", "vector", "group", F.col("group").alias("bag"), "parts_in", "parts_out", F.explode(meets).alias("m")).select(
        "row", "vector", "group", "bag", "m.x", "m.y", "m.side", "parts_in", "parts_out").filter("x < parts_out and y < parts_out and y >= -parts_in").drop("parts_in", "parts_out")
    sure = dealt.filter("near").select("row", F.col("first").alias("to"), (F.col("inside") - 1).alias("links"))
    return keep(work.unionByName(blocks).groupBy("bag", "x", "y").applyInPandas(_confirm(cosine), kind).unionByName(sure), "links")


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.9, recall: float = 0.95) -> DataFrame:
    """Each vector's group of near duplicates.

    Vectors are linked at a cosine of `cosine` or more; a group is all that links reach. Returns a
    row per input row: key, n_links (the other rows linked to it), component_id (the group's
    smallest key) and kept (the row whose key that is). Vectors that are null, empty, zero or hold
    a null or a number that isn't finite stay alone; vectors of different lengths aren't linked.
    Rows that repeat a key count each for itself. Other columns don't matter.

    A forest finds the groups: each tree splits the vectors again and again at the middle of a
    random direction, those near the middle to both sides, until leaves are small enough to
    compare all of their vectors. There are as many trees as it takes to bring two vectors of the
    least similarity together with probability `recall`; more similar ones meet more surely. The
    splits are fitted on samples of bounded size and applied to every vector. Then all members of
    a group are compared in double precision. In a group of more than LEAF vectors, those within
    half the allowed angle of its middle are linked without comparing them pair by pair.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = keep(vectors.select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector")).withColumn("row", F.monotonically_increasing_id()), "vectors")
    points = rows.select("row", "vector").mapInArrow(_small, "row long, size int, v binary")
    near = _leaves(points, _trees(rows.count(), cosine, recall)).groupBy(CELL).applyInPandas(_meet(cosine), "a long, b long")
    links = _compared(rows, components(near), cosine)
    group = components(links.select(F.col("row").alias("a"), F.col("to").alias("b")))
    counted = links.groupBy("row").agg(F.sum("links").alias("n_links")).join(group, F.col("row") == F.col("node")).select("row", "n_links", "component")
    found = keep(rows.select("row", "key").join(counted, "row", "left"), "counted")
    names = keep(found.filter("component is not null").groupBy("component").agg(F.min("key").alias("component_id"), F.count("*").alias("n")), "names")
    alone = found.filter("component is null").select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    return join_groups(found.filter("component is not null"), names, ["component"], "n").select("key", "n_links", "component_id").unionByName(alone).select(
        F.col("key").alias(key), "n_links", "component_id", F.expr("key <=> component_id").alias("kept"))


def linked_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near duplicates among all embeddings."""
    return near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
