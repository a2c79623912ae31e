"""Tables kept between steps, joins that spread frequent keys, and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.session import fresh_path

#: A key is frequent with more than this share of all rows, so there are fewer than 1,024 of them.
FREQUENT = 1 / 1024
#: Slots of a filter table; it is broadcast, and at 8 bytes a slot never exceeds 8 MB.
SLOTS = 1 << 20


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def keep(df: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared folder and read back: later steps don't recompute them,
    and a lost executor doesn't lose them."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_groups(rows: DataFrame, groups: DataFrame, on: list[str], size: str) -> DataFrame:
    """Join rows with one row per key, whose column `size` counts the key's rows.

    Frequent keys are fewer than 1,024 by definition and are broadcast, so their rows stay
    where they are; the others are shuffled, none with more than 1/1024 of all rows.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    frequent = groups.filter(F.col(size) > total * FREQUENT)
    return rows.join(F.broadcast(frequent), on).unionByName(
        rows.join(F.broadcast(frequent.select(on)), on, "left_anti")
        .join(groups.filter(F.col(size) <= total * FREQUENT), on))


def slot(*columns) -> F.Column:
    return F.pmod(F.xxhash64(*columns), F.lit(SLOTS))


def in_slots(rows: DataFrame, slots: DataFrame, key: str, outside: bool = False) -> DataFrame:
    """Rows whose key falls into one of the slots, or the others: a filter without a shuffle of the rows.

    Inside are all rows whose key made a slot and few others; an exact join follows.
    """
    return rows.withColumn("_slot", slot(key)).join(
        F.broadcast(slots.select(F.col("slot").alias("_slot")).distinct()), "_slot", "left_anti" if outside else "left_semi").drop("_slot")


def components(edges: DataFrame) -> DataFrame:
    """Connected components of links (a, b): each linked node with `component`, its smallest member.

    Each round maps every node to its neighbour or itself, whichever comes first in an order
    drawn anew by hashing, and contracts the links; the number of links falls by a constant
    factor a round whatever the graph's shape. Only tables of links and nodes are kept.
    """
    links = keep(edges.select(F.col("a").cast("long"), F.col("b").cast("long")).filter("a != b").distinct(), "links")
    nodes, turn = None, 0
    while links.head(1):
        turn += 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("o"), F.col(c).alias("id"))
        to = keep(both.groupBy("a").agg(F.min(order("b")).alias("m"), F.count("*").alias("n"))
                  .select("a", F.least("m", order("a"))["id"].alias("to"), "n"), "steps")
        if nodes is None:
            nodes = to.select(F.col("a").alias("node"), "to")
        else:
            held = nodes.groupBy("to").agg(F.count("*").alias("k"))
            step = keep(held.join(to.select(F.col("a").alias("to"), F.col("to").alias("next")), "to", "left"), "held")
            nodes = join_groups(nodes, step, ["to"], "k").select("node", F.coalesce("next", "to").alias("to"))
        nodes = keep(nodes, "nodes")
        half = join_groups(links, to, ["a"], "n").select(F.col("to").alias("x"), F.col("b").alias("a"))
        links = keep(join_groups(half, to, ["a"], "n").select(F.least("x", "to").alias("a"), F.greatest("x", "to").alias("b"))
                     .filter("a != b").distinct(), "links")
    if nodes is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    named = keep(nodes.groupBy("to").agg(F.min("node").alias("component"), F.count("*").alias("k")), "named")
    return join_groups(nodes, named, ["to"], "k").select("node", "component")


def without(docs: DataFrame, dropped: DataFrame, key: str = "doc_id") -> DataFrame:
    """All columns of the documents whose key isn't among the dropped ones; null keys stay.

    Only texts that share a slot with a dropped key are shuffled.
    """
    gone = keep(dropped.select(key).distinct(), "dropped")
    slots = gone.select(slot(key).alias("slot"))
    return in_slots(docs, slots, key, outside=True).unionByName(in_slots(docs, slots, key).join(gone, key, "left_anti").select(docs.columns))
