"""A manifest that proves what each row of a table held: hashes of rows, joined in trees by source up to one root."""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm.tables import documents, keep
from furlong.session import ship_package

#: Hashes that are joined into one.
RUN = 16
#: Levels that one task joins, so a block has at most 16^3 = 4,096 nodes.
LEVELS = 3
SPAN = RUN**LEVELS

NODES = "branch string, place long, n long, node string"
PROOF = "array<struct<before:string,after:string>>"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_hash(columns: list[Column]) -> Column:
    """SHA-256 over each value's length in bytes, a colon and the value, or a dash for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def layers(nodes: list[str], n: int) -> list[list[str]]:
    """A block's nodes, those above them, and so on: LEVELS steps, or up to one node if the whole branch of n nodes fits."""
    out = [nodes]
    while len(out) <= LEVELS if n > SPAN else len(out[-1]) > 1:
        out.append([digest("".join(out[-1][i:i + RUN])) for i in range(0, len(out[-1]), RUN)])
    return out


def siblings(within: list[list[str]], i: int) -> list[tuple[str, str]]:
    """What stands before and after node i in its run, and so for each node above it in the block."""
    path = []
    for layer in within[:-1]:
        start = i - i % RUN
        path.append(("".join(layer[start:i]), "".join(layer[i + 1:start + RUN])))
        i //= RUN
    return path


def folded(node: str, proof: list[tuple[str, str]]) -> str:
    """The root that a node and its siblings lead to."""
    for before, after in proof:
        node = digest(before + node + after)
    return node


def _placed(rows: DataFrame, branch: str, order: list[str]) -> DataFrame:
    """Adds each row's place in its branch, from 0, and the branch's number of rows.

    The rows are sorted over all tasks and written, so that their places can't change any more.
    """
    row = F.monotonically_increasing_id()
    sorted_ = keep(rows.repartitionByRange(branch, *order).sortWithinPartitions(branch, *order).withColumn("row", row)
                   .withColumn("part", F.shiftright("row", 33)), "sorted")
    # At most one row for each branch and each task of the sort.
    parts = keep(sorted_.groupBy(branch, "part").agg(F.min("row").alias("first"), F.count("*").alias("k")), "parts").selectExpr(
        f"`{branch}`", "part", f"sum(k) over (partition by `{branch}` order by part) - k - first as shift", f"sum(k) over (partition by `{branch}`) as n")
    return sorted_.join(parts, [branch, "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _raised(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, the tops of their blocks, and so on up to one node a branch."""
    def top(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("place")
        n = int(frame["n"].iloc[0])
        return pd.DataFrame({"branch": frame["branch"].iloc[:1], "place": int(frame["place"].iloc[0]) // SPAN, "n": -(-n // SPAN),
                             "node": layers(frame["node"].tolist(), n)[-1][0]})

    out = [nodes]
    while len(out) == 1 or out[-1].filter("n > 1").head(1):
        out.append(keep(out[-1].select("branch", "place", "n", "node").groupBy("branch", F.expr(f"place div {SPAN}")).applyInPandas(top, NODES), "tops"))
    return out


def _lowered(nodes: DataFrame, above: DataFrame, also: str) -> DataFrame:
    """Each node's siblings up to the root, and the root that its column `found` leads to.

    A block's nodes meet the siblings of its top, which lie outside of it, in one task. The task
    joins the block's own nodes again, completes each proof and folds it.
    """
    def fold(mine: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        mine = mine.sort_values("place").reset_index(drop=True)
        rest = [(x["before"], x["after"]) for x in outer["proof"].iloc[0]]
        within = layers(mine["node"].tolist(), int(mine["n"].iloc[0]))
        proofs = [siblings(within, i) + rest for i in range(len(mine))]
        mine["proof"] = [[{"before": b, "after": a} for b, a in proof] for proof in proofs]
        mine["folded"] = [folded(x, proof) for x, proof in zip(mine["found"], proofs)]
        return mine.assign(subroot=outer["subroot"].iloc[0], root=outer["root"].iloc[0])[names]

    names = ["branch", "place", "node", also, "proof", "folded", "subroot", "root"]
    left = nodes.select("branch", "place", "n", "node", "found", also).groupBy("branch", F.expr(f"place div {SPAN}").alias("block"))
    right = above.select("branch", F.col("place").alias("block"), "proof", "subroot", "root").groupBy("branch", "block")
    return left.cogroup(right).applyInPandas(fold, f"branch string, place long, node string, `{also}` string, proof {PROOF}, folded string, subroot string, root string")


def proven(docs: DataFrame, columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"), key: str = "doc_id", source: str = "source",
           found: dict[str, Column] | None = None) -> DataFrame:
    """Each row's hash, and the proof that it belongs to the table's root.

    Returns a row per input row: key, leaf (the hash of the named columns), proof (from the leaf
    up, the hashes before and after it in its run), subroot (its source's), root, and folded_root,
    the root that the row leads to as it is found now: `found` gives other values for some of the
    columns. It equals root if and only if nothing has changed.

    Leaves of a source are ordered by key, null keys first; equal keys by hash. Every 16 are
    joined into one, level by level, up to the source's subroot; the subroots, null source first
    and then by their bytes, up to the root. An empty table has no rows and no root. Other columns
    don't matter.

    No task holds more than 4,096 leaves, however large a source is.
    """
    ship_package(docs.sparkSession)
    now = [(found or {}).get(c, F.col(c)) for c in columns]
    # Null sources come first, so the others get a prefix.
    rows = docs.select(F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("branch"), F.col(key).cast("long").alias("key"),
                       row_hash([F.col(c) for c in columns]).alias("node"), row_hash(now).alias("found"))
    leaves = _placed(rows, "branch", ["key", "node"]).withColumn("key", F.col("key").cast("string"))
    tops = _raised(leaves)
    # The subroots are one more branch.
    subroots = keep(_placed(tops[-1].select(F.lit("").alias("all"), F.col("branch").alias("key"), "node", F.col("node").alias("found")), "all", ["key"])
                    .withColumnRenamed("all", "branch"), "subroots")
    roots = _raised(subroots)
    above = roots[-1].select("branch", "place", F.expr(f"cast(array() as {PROOF})").alias("proof"), F.col("node").alias("subroot"), F.col("node").alias("root"))
    for level in reversed(roots[1:-1]):
        above = _lowered(level.selectExpr("*", "node as found", "node as key"), above, "key")
    above = _lowered(subroots, above, "key").select(F.col("key").alias("branch"), F.lit(0).cast("long").alias("place"), "proof", F.col("node").alias("subroot"), "root")
    for level in reversed(tops[1:-1]):
        above = _lowered(level.selectExpr("*", "node as found", "node as key"), above, "key")
    return _lowered(leaves, above, "key").select(
        F.col("key").cast("long").alias(key), F.col("node").alias("leaf"), "proof", "subroot", "root", F.col("folded").alias("folded_root"))


def tampered_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents' proofs, checked after the capitals of about every fifth text were made small."""
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rows = proven(documents(spark, sf_dir), found={"text": F.when(changed, small).otherwise(F.col("text"))})
    joined = F.array_join(F.transform("proof", lambda x: F.concat(x["before"], x["after"])), "")
    return rows.select("doc_id", "leaf", "subroot", "root", F.sha2(joined, 256).alias("proof_sha256"), "folded_root",
                       (F.col("folded_root") == F.col("root")).alias("verified"))
