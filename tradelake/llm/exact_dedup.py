"""Exact deduplication by most-significant-digit radix partitioning.

Documents are split by successive digits: first by their length and first 64 bytes, then each group
that still holds several documents by the following run, and so on until every group is a single
document or its text has ended. Texts are compared as bytes throughout; no digest decides equality.
Each digit is longer than the last, so a text of n bytes takes O(log n) levels.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.storage import read_table, staged

FIRST_DIGIT_BYTES = 64
DIGIT_GROWTH = 16


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased and NULL as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the group of equal texts it belongs to.

    Columns: the id, ``keep_id`` (largest id of the group), ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text, given for reference. NULL text counts as empty and
    NULL ids sort below all others. If several rows share the largest id, one of them is kept.
    Other columns of ``docs`` are ignored.

    Only counts per digit are aggregated, after a partial sum in each task, and the join back to
    the documents is a merge join, whose partitions can be split, so a group holding much of the input does not land in one task.
    """
    raw = F.encode(normalised(F.col(text_col)), "UTF-8")
    rows = docs.select(F.col(id_col).alias("id"), raw.alias("rest"))
    rows = rows.select("*", F.octet_length("rest").cast("long").alias("part"), F.sha2("rest", 256).alias("sha"))
    width, done = FIRST_DIGIT_BYTES, []
    while True:
        keyed = rows.select(
            "id", "part", "sha", F.expr(f"substring(rest, 1, {width})").alias("digit"),
            F.expr(f"CASE WHEN octet_length(rest) > {width} THEN substring(rest, {width + 1}) END").alias("rest"))
        shared = staged(
            keyed.groupBy("part", "digit").agg(F.count("*").alias("size"), F.max("id").alias("keep"))
            .where("size > 1").withColumn("next_part", F.monotonically_increasing_id()), "radix-parts")
        split = staged(
            keyed.join(shared.hint("merge"), ["part", "digit"], "left").select(
                "id", "sha", F.col("next_part").alias("part"),
                F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("keep")).alias("keep"),
                F.coalesce("size", F.lit(1).cast("long")).alias("size"),
                F.when(F.col("size") > 1, F.col("rest")).alias("rest")), "radix-level")
        done.append(split.where("rest IS NULL").drop("rest", "part"))
        rows = split.where("rest IS NOT NULL").select("id", "part", "rest", "sha")
        if rows.isEmpty():
            break
        width *= DIGIT_GROWTH
    found = done[0]
    for level in done[1:]:
        found = found.unionAll(level)
    is_largest = F.col("id").eqNullSafe(F.col("keep"))
    largest = (found.where(is_largest).groupBy("id", "sha", "keep", "size").count()
               .select("id", "sha", "keep", "size",
                       F.explode(F.sequence(F.lit(1).cast("long"), "count")).alias("copy"))
               .withColumn("kept", F.col("copy") == 1).drop("copy"))
    return found.where(~is_largest).withColumn("kept", F.lit(False)).unionByName(largest).select(
        F.col("id").alias(id_col), F.col("keep").alias("keep_id"), F.col("size").alias("group_size"),
        "kept", F.col("sha").alias("text_sha256"))


def exact_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of equal texts over all documents."""
    return exact_duplicates(read_table(spark, sf_dir, "documents"))
