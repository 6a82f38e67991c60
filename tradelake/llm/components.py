"""Connected components of a graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.storage import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of the edges (``a``, ``b``) to its component's smallest node.

    Returns ``node`` and ``component``. In each round, every node joins its neighbour of lowest hash
    (or itself), and the graph shrinks to the nodes chosen. The random order makes long chains
    shrink by a constant factor a round. All steps are joins and partially aggregated minima, so a node
    with very many neighbours is no burden on one task.
    """
    ends = edges.where("a != b").select("a", "b")
    ends = staged(ends.unionAll(ends.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges")
    labels = ends.select(F.col("a").alias("node")).distinct().withColumn("root", F.col("node"))
    rounds = 0
    while not ends.isEmpty():
        rounds += 1

        def order(name: str, salt: int = rounds):
            return F.struct(F.xxhash64(F.lit(salt), F.col(name)).alias("h"), F.col(name).alias("n"))

        chosen = staged(ends.groupBy("a").agg(F.min(order("b")).alias("low")).select(
            F.col("a").alias("root"), F.least(F.col("low"), order("a"))["n"].alias("next")), "chosen")
        labels = staged(labels.join(chosen, "root", "left")
                        .select("node", F.coalesce("next", "root").alias("root")), "labels")
        ends = staged(
            ends.join(chosen.select(F.col("root").alias("a"), F.col("next").alias("to_a")), "a")
            .join(chosen.select(F.col("root").alias("b"), F.col("next").alias("to_b")), "b")
            .where("to_a != to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(), "edges")
    least = labels.groupBy("root").agg(F.min("node").alias("component"))
    return staged(labels.join(least, "root").select("node", "component"), "components")
