"""Sharding by rendezvous hashing of record keys over weighted shards.

Every record goes to the shard with the lowest score -ln(u) / weight, where u is a uniform hash of
the record's key and the shard's number. The choice depends only on the key and the shards, so a new shard
takes records only into itself and a removed one gives up only its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelake.llm.storage import read_table

SHARDS = 16
SLOT_BINS = 4096


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The number of the winning shard for ``key``; shards of weight 0 take nothing."""
    def score(shard: int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.log(uniform) / weight).alias("score"), F.lit(shard).alias("shard"))

    scores = [score(n, float(w)) for n, w in enumerate(weights) if w > 0]
    if not scores:
        raise ValueError("at least one shard needs a weight above 0")
    return (F.least(*scores) if len(scores) > 1 else scores[0])["shard"]


def shard_documents(docs: DataFrame, weights: Sequence[float] = (1.0,) * SHARDS, new_weight: float = 1.0,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document in a shard and number the documents of each shard without gaps.

    Columns: the id, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``, ``law`` (``key``),
    ``shard``, ``slot`` and ``grown_shard``, the shard once one more of ``new_weight`` is added.
    NULL text has no bytes and the checksum of an empty one. A NULL id is a key of its own, and
    repeated ids share a shard but not a slot. Other columns are ignored.

    Slots follow hash bins within a shard. Offsets come from counts per bin, and repeated rows are
    counted before they are numbered, so no task sorts a whole shard or a key's every copy.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    placed = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    distinct = placed.groupBy("id", "size", "text_crc32").agg(F.count("*").alias("copies")).select(
        "*", rendezvous_shard(F.col("id"), weights).alias("shard"),
        rendezvous_shard(F.col("id"), [*weights, new_weight]).alias("grown_shard"),
        F.pmod(F.xxhash64("id", "size", "text_crc32"), F.lit(SLOT_BINS)).alias("bin"))
    # At most one row per shard and bin, whatever the input's size.
    bins = distinct.groupBy("shard", "bin").agg(F.sum("copies").alias("rows"))
    before = Window.partitionBy("shard").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.select("shard", "bin", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("bin_start"))
    within = (Window.partitionBy("shard", "bin").orderBy("id", "size", "text_crc32")
              .rowsBetween(Window.unboundedPreceding, -1))
    numbered = distinct.withColumn("start", F.coalesce(F.sum("copies").over(within), F.lit(0)))
    return (numbered.join(F.broadcast(bins), ["shard", "bin"])
            .withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
            .select(F.col("id").alias(id_col), "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("bin_start") + F.col("start") + F.col("copy")).alias("slot"), "grown_shard"))


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents dealt to sixteen equal shards."""
    return shard_documents(read_table(spark, sf_dir, "documents"))
