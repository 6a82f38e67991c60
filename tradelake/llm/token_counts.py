"""Documents and their token counts in flat token files that have no index.

Such a file is a plain run of fixed-width token ids, with a separator id after each document. Files are
cut into blocks, each block is searched for separators in one vectorised comparison, and a
prefix scan over the blocks' summaries joins the documents that a block boundary cuts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 1 << 20
TASK_BLOCKS = 64
"""Blocks a task reads, one after the other, if there are enough for all tasks."""

DOCUMENT = pa.struct([("first_token", pa.int64()), ("n_tokens", pa.int64())])


def _read_blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Read each listed block, and nothing else, of files in a folder that all executors share."""
    for batch in batches:
        for file, number in zip(batch.column("file").to_pylist(), batch.column("number").to_pylist(), strict=True):
            with open(file.removeprefix("file:"), "rb") as source:
                source.seek(number * size)
                block = source.read(size)
            yield pa.RecordBatch.from_arrays(
                [pa.array([file]), pa.array([number], pa.int32()), pa.array([block], pa.binary())], ["file", "number", "block"])


def _separators(batches: Iterator[pa.RecordBatch], separator: int, kind: np.dtype,
                block_tokens: int) -> Iterator[pa.RecordBatch]:
    """For each block: its first and last separator, its end, and the documents between its separators."""
    for batch in batches:
        found, ends = [], []
        for number, block in zip(batch.column("number").to_pylist(), batch.column("block"), strict=True):
            tokens = np.frombuffer(block.as_buffer(), kind)
            found.append(np.flatnonzero(tokens == separator) + number * block_tokens)
            ends.append(number * block_tokens + len(tokens))
        first = pa.array([int(at[0]) if len(at) else None for at in found], pa.int64())
        last = pa.array([int(at[-1]) if len(at) else None for at in found], pa.int64())
        offsets = np.cumsum([0, *(max(0, len(at) - 1) for at in found)]).astype(np.int32)
        starts = np.concatenate([np.zeros(0, np.int64), *(at[:-1] + 1 for at in found)])
        sizes = np.concatenate([np.zeros(0, np.int64), *(np.diff(at) - 1 for at in found)])
        inner = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(
            [pa.array(starts), pa.array(sizes)], fields=list(DOCUMENT)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("file"), batch.column("number"), first, last, pa.array(ends, pa.int64()), inner],
            ["file", "number", "first", "last", "end", "inner"])


def count_tokens(spark: SparkSession, path: str, separator: int, token_bytes: int = 2,
                 block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document of the token files in ``path``.

    Columns: ``file``, ``document`` (its number in the file, from 0), ``first_token`` (its place in the file)
    and ``n_tokens`` without the separator. Ids are little-endian and unsigned. Two separators in a row enclose an
    empty document. Tokens after the last separator are a document, too; an empty file has none.

    Files in a shared folder (``file:`` paths) may have any size, as each task reads only its own blocks. In other
    stores a file is read by one task, so there it should be of a size that suits a task, at most 2 GB.
    """
    kind = np.dtype(f"<u{token_bytes}")
    size = block_tokens * token_bytes
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).where("length > 0")
    last = F.floor((F.col("length") - 1) / size).cast("int")
    listed = files.agg(F.sum(last + 1).alias("blocks"), F.bool_and(F.col("path").startswith("file:")).alias("shared")).first()
    if listed.shared:
        tasks = min(listed.blocks, max(spark.sparkContext.defaultParallelism, listed.blocks // TASK_BLOCKS))
        blocks = files.select(F.col("path").alias("file"), F.explode(F.sequence(F.lit(0), last)).alias("number")).repartition(tasks)
    else:
        cut = F.transform(F.sequence(F.lit(0), last), lambda n: F.substring("content", n * size + 1, F.lit(size)))
        blocks = files.select(F.col("path").alias("file"), F.posexplode(cut).alias("number", "block"))
    blocks = blocks.mapInArrow(
        lambda b: _separators(_read_blocks(b, size) if listed.shared else b, separator, kind, block_tokens),
        "file string, number int, first long, last long, end long, inner array<struct<first_token: long, n_tokens: long>>")
    # The scan sees one row a block, so at most a few thousand a file.
    order = Window.partitionBy("file").orderBy("number")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    scanned = blocks.select(
        "first", "file", "inner", "end",
        F.coalesce(F.sum(F.when(F.col("first").isNotNull(), F.size("inner") + 1)).over(before), F.lit(0)).alias("earlier"),
        (F.coalesce(F.max("last").over(before), F.lit(-1)) + 1).alias("open"),
        (F.coalesce(F.max("last").over(order), F.lit(-1)) + 1).alias("rest"),
        F.lead("number").over(order).isNull().alias("is_last"))

    def document(start: Column, stop: Column) -> Column:
        return F.struct(start.alias("first_token"), (stop - start).alias("n_tokens"))

    none = F.slice("inner", 1, 0)
    joined = F.when(F.col("first").isNotNull(), F.concat(F.array(document(F.col("open"), F.col("first"))), "inner"))
    rest = F.when(F.col("is_last") & (F.col("end") > F.col("rest")), F.array(document(F.col("rest"), F.col("end"))))
    return (scanned.select("file", "earlier", F.posexplode(F.concat(F.coalesce(joined, none), F.coalesce(rest, none))))
            .select("file", (F.col("earlier") + F.col("pos")).alias("document"), "col.first_token", "col.n_tokens"))
