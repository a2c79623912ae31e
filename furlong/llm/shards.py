"""Stable shards by jump consistent hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm.tables import documents

#: Rows of a shard are numbered in so many parts, side by side.
PARTS = 1024
_FACTOR = 2862933555777941757


def jump_shard(key: Column, shards: int) -> Column:
    """The shard of a 64-bit key, by Lamping and Veach's jump consistent hash.

    A key's jumps come from a generator seeded with the key alone; its shard is the last jump
    that lands below the number of shards. So with one more shard a key either stays or moves
    into the new one, which takes 1/(shards + 1) of the keys. A null key counts as 0.
    """
    # The generator works modulo 2^64, so its state is kept as an unsigned decimal.
    seed = F.coalesce(key.cast("long"), F.lit(0)).cast("decimal(20,0)")
    two64 = F.lit(str(2**64)).cast("decimal(20,0)")
    start = F.struct(F.when(seed < 0, seed + two64).otherwise(seed).cast("decimal(20,0)").alias("state"),
                     F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))

    def jump(at: Column, _: Column) -> Column:
        state = ((at["state"] * F.lit(_FACTOR).cast("decimal(19,0)") + F.lit(1)) % two64).cast("decimal(20,0)")
        high = F.floor(state / F.lit(2**33).cast("decimal(20,0)")).cast("double") + 1
        land = F.floor((at["next"] + 1).cast("double") * (F.lit(2.0**31) / high)).cast("long")
        return F.when(at["next"] >= shards, at).otherwise(
            F.struct(state.alias("state"), at["next"].alias("shard"), land.alias("next")))

    return F.aggregate(F.sequence(F.lit(0), F.lit(shards)), start, jump)["shard"].cast("int")


def numbered(rows: DataFrame, shard: str, key: str) -> DataFrame:
    """Adds `slot`, numbering each shard's rows from 0 without a gap.

    Rows are dealt by a hash of the key into parts that are numbered side by side, each from
    where the parts before it end; repeated keys get numbers of their own.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int"))
    sizes = dealt.groupBy(shard, "_part").count()
    # At most shards x 1,024 rows, whatever the input's size.
    before = F.aggregate(F.filter("all", lambda x: x["_part"] < F.col("one._part")), F.lit(0).cast("long"), lambda a, x: a + x["count"])
    starts = (sizes.groupBy(shard).agg(F.collect_list(F.struct("_part", "count")).alias("all"))
              .withColumn("one", F.explode("all")).select(shard, F.col("one._part").alias("_part"), before.alias("_before")))
    within = F.expr(f"row_number() over (partition by `{shard}`, _part order by `{key}`)")
    return (dealt.withColumn("_within", within).join(F.broadcast(starts), [shard, "_part"])
            .withColumn("slot", F.col("_before") + F.col("_within") - 1).drop("_part", "_before", "_within"))


def sharded_documents(spark: SparkSession, sf_dir: str, shards: int = 16) -> DataFrame:
    """All documents dealt into shards by doc_id, with each one's place in its shard and its
    shard once there is one more. A null text has no bytes, and the checksum of none."""
    text = F.coalesce("text", F.lit(""))
    return numbered(documents(spark, sf_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"),
        jump_shard(F.col("doc_id"), shards).alias("shard"), jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard")), "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
