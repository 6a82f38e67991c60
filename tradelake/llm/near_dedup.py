"""Near-duplicate detection with SetSketch registers.

A document is the set of its distinct five-word shingles. Two documents are linked when their sets'
Jaccard similarity is at least 0.75, and linked documents form components. The steps:

1. Every document gets a sketch: each register keeps the smallest exponential variate over the set,
   on a logarithmic scale cut off at both ends. Sketches of parts merge by maximum. Documents with equal
   sets are folded into one class here, before anything is compared.
2. Bands of registers bring similar classes into common buckets. Each class is first checked against
   one hub only: the bucket centre it meets most often. This resolves groups of thousands of copies
   with one comparison a class.
3. Buckets that still hold several components are compared in blocks: what lies outside the bucket's
   main component against the whole bucket. A joint likelihood estimate over all
   registers discards pairs that are clearly below the threshold.
4. Every link is confirmed on the full shingle sets; no estimate ever makes one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelake.llm.components import connected_components
from tradelake.llm.storage import read_table, staged
from tradelake.llm.words import mix, slices, word_hashes

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75

REGISTERS = 128
BAND_ROWS = 4
"""A pair at similarity 0.75 shares none of the 32 bands of 4 registers with probability 5e-6."""
BASE = 1.001
RATE = 20.0
MAX_REGISTER = 65535
BLOCK_ROWS = 512
BLOCK_SHINGLES = 2_000_000
ESTIMATE_MARGIN = 0.2
"""Five standard errors of the similarity estimate from 128 registers at 0.75."""

_rng = np.random.default_rng(20250301)
_MULTIPLIERS = _rng.integers(1 << 31, 1 << 32, REGISTERS, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_MASKS = _rng.integers(0, 1 << 32, REGISTERS, dtype=np.uint64).astype(np.uint32)
_FACTORS = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles; a shorter text is one shingle, an empty one none."""
    if not len(words):
        return np.zeros(0, np.uint64)
    width = min(size, len(words))
    count = len(words) - width + 1
    total = np.full(count, width, np.uint64)
    for i in range(width):
        total += words[i:i + count] * _FACTORS[i]
    return np.unique(mix(total))


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a non-empty set of 64-bit hashes."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.empty(REGISTERS)
    for i in range(REGISTERS):
        least[i] = ((short ^ _MASKS[i]) * _MULTIPLIERS[i]).min()
    exponential = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)) + MAX_REGISTER // 4,
                   0, MAX_REGISTER).astype(np.uint16)


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: int) -> np.ndarray:
    """Most likely Jaccard similarity of sets, given their registers and sizes.

    With u and v the shares of the union found only in a and only in b, a register of a exceeds
    b's with probability u, falls below it with v, and ties otherwise. The sizes fix u and v for any
    similarity j, and the likelihood of the three counts is maximal where its derivative is zero, found by bisection.
    """
    above, below = (a > b).sum(-1), (a < b).sum(-1)
    ties = a.shape[-1] - above - below
    share = size_a / (size_a + size_b)
    most = np.minimum(share, 1 - share) / np.maximum(share, 1 - share)
    low, high = np.full(ties.shape, 1e-9), most - 1e-9
    for _ in range(12):
        j = (low + high) / 2
        only_a, only_b = share * (1 + j) - j, (1 - share) * (1 + j) - j
        rising = (ties / j + above * (share - 1) / np.maximum(only_a, 1e-12)
                  - below * share / np.maximum(only_b, 1e-12)) > 0
        low, high = np.where(rising, j, low), np.where(rising, high, j)
    return (low + high) / 2


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        hashes, offsets = word_hashes(batch.column("text"))
        sizes, first, second, sketch = [], [], [], []
        for start, stop in zip(offsets[:-1], offsets[1:], strict=True):
            shingles = shingle_hashes(hashes[start:stop])
            sizes.append(len(shingles))
            first.append(int(shingles.sum(dtype=np.uint64).astype(np.int64)))
            second.append(int(mix(shingles ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64).astype(np.int64)))
            sketch.append(registers(shingles).tobytes() if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()),
             pa.array(second, pa.int64()), pa.array(sketch, pa.binary())],
            ["id", "n_shingles", "set_1", "set_2", "registers"])


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bands = REGISTERS // BAND_ROWS
    salt = mix(np.arange(1, bands + 1, dtype=np.uint64))
    for batch in batches:
        if not batch.num_rows:
            continue
        regs = np.frombuffer(b"".join(batch.column("registers").to_pylist()), np.uint16)
        packed = regs.reshape(batch.num_rows, bands, BAND_ROWS).copy().view(np.uint64)[:, :, 0]
        keys = mix(packed ^ salt).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(batch.column("node").to_numpy(), bands)), pa.array(keys.ravel())],
            ["node", "bucket"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The full shingle set of each class, from those texts of its document that belong to the class."""
    for batch in slices(batches, "text"):
        hashes, offsets = word_hashes(batch.column("text"))
        sets = [shingle_hashes(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        own = np.array([int(s.sum(dtype=np.uint64).astype(np.int64)) for s in sets]) == batch.column("set_1").to_numpy()
        found = pa.RecordBatch.from_arrays([batch.column("node"), pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "shingles"])
        yield found.filter(pa.array(own))


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full sets reach the threshold."""
    for batch in batches:
        keep = np.zeros(batch.num_rows, bool)
        for i in range(batch.num_rows):
            a = np.frombuffer(batch.column("set_a")[i].as_buffer(), np.uint64)
            b = np.frombuffer(batch.column("set_b")[i].as_buffer(), np.uint64)
            if 100 * min(len(a), len(b)) < MIN_SIMILARITY_PERCENT * max(len(a), len(b)):
                continue
            both = np.sort(np.concatenate([a, b]), kind="stable")
            common = int(np.count_nonzero(both[1:] == both[:-1]))
            keep[i] = 100 * common >= MIN_SIMILARITY_PERCENT * (len(a) + len(b) - common)
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def _confirm(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Links among candidate pairs (a, b), checked on full sets; ``b`` should be the rarer side."""
    joined = (pairs.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
              .join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a"))
    return joined.select("a", "b", "set_a", "set_b").mapInArrow(_confirmed, "a long, b long")


def _block_links(keys: tuple, table: pa.Table) -> pa.Table:
    """Links of one block between rows of different components.

    The estimate leaves out rows that are clearly too different. For the others, an index of the
    block's shingles gives the exact size of every intersection.
    """
    def columns(part: pa.Table) -> tuple[np.ndarray, ...]:
        regs = np.frombuffer(b"".join(part.column("registers").to_pylist()), np.uint16).reshape(-1, REGISTERS)
        return part.column("node").to_numpy(), part.column("component").to_numpy(), part.column("n_shingles").to_numpy(), regs

    asks = table.filter(table.column("asks"))
    held = table.filter(pc.invert(table.column("asks")))
    links: list[tuple[int, int]] = []
    if asks.num_rows and held.num_rows:
        node, component, size, regs = columns(held)
        shingles = np.frombuffer(b"".join(held.column("shingles").to_pylist()), np.uint64)
        order = np.argsort(shingles)
        shingles, owner = shingles[order], np.repeat(np.arange(len(node)), size)[order]
        for n, c, s, r, own in zip(*columns(asks), asks.column("shingles").to_pylist(), strict=True):
            may = (component != c) & (100 * np.minimum(size, s) >= MIN_SIMILARITY_PERCENT * np.maximum(size, s))
            may[may] = estimated_similarity(regs[may], r, size[may], s) >= MIN_SIMILARITY_PERCENT / 100 - ESTIMATE_MARGIN
            if not may.any():
                continue
            own = np.frombuffer(own, np.uint64)
            first = np.searchsorted(shingles, own)
            count = np.searchsorted(shingles, own, side="right") - first
            hits = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
            common = np.bincount(owner[hits], minlength=len(node))
            may &= 100 * common >= MIN_SIMILARITY_PERCENT * (size + s - common)
            links += [(int(n), int(other)) for other in node[may]]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _open_links(members: DataFrame, labels: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between different components that share a bucket."""
    named = (members.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
             .join(classes.select("node", "n_shingles"), "node"))
    parts = named.groupBy("bucket", "component").agg(F.count("*").alias("rows"), F.sum("n_shingles").alias("shingles"))
    whole = staged(parts.groupBy("bucket").agg(
        F.count("*").alias("parts"), F.max_by("component", F.struct("rows", "component")).alias("main"),
        F.ceil(F.greatest(F.sum("rows") / BLOCK_ROWS, F.sum("shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
        .where("parts > 1").drop("parts"), "open-buckets")
    rows = (named.join(whole, "bucket").withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
            .join(classes.select("node", "registers"), "node").join(sets, "node"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    data = ["node", "component", "n_shingles", "registers", "shingles"]
    held = rows.select("bucket", F.col("own").alias("block"), every.alias("asking"), *data, F.lit(False).alias("asks"))
    asks = rows.where("component != main").select(
        "bucket", every.alias("block"), F.col("own").alias("asking"), *data, F.lit(True).alias("asks"))
    return held.unionAll(asks).groupBy("bucket", "block", "asking").applyInArrow(_block_links, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its component of near duplicates.

    Columns: the id, ``n_shingles`` (distinct shingles), ``component_id`` (smallest id of the
    component) and ``kept`` (whether this document is that one). Words are runs of bytes other than white space, with A-Z
    lower-cased. NULL, empty and blank texts have no shingles and stay alone. Repeated rows are one
    document and all get the same answer. Different texts with one id belong to one component. A NULL id is never a
    component's id unless the document has no other to join. Other columns are ignored.
    """
    text = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = staged(text.mapInArrow(
        _sketches, "id long, n_shingles long, set_1 long, set_2 long, registers binary"), "sketches")
    # One class per distinct set, numbered on its own, as one id may have several texts.
    same_set = ["set_1", "set_2", "n_shingles"]
    classes = staged(
        sketches.where("id IS NOT NULL AND n_shingles > 0").groupBy(*same_set)
        .agg(F.min("id").alias("id"), F.first("registers").alias("registers"))
        .withColumn("node", F.monotonically_increasing_id()), "classes")
    keys = classes.select("node", "registers").mapInArrow(_band_keys, "node long, bucket long")
    buckets = staged(keys.groupBy("bucket").agg(F.count("*").alias("rows")).where("rows > 1"), "buckets")
    members = staged(keys.join(buckets, "bucket"), "members")
    # The most central class of each bucket: the one that meets most others over all its buckets.
    reach = members.groupBy("node").agg(F.sum("rows").alias("reach"))
    ranked = staged(members.join(reach, "node"), "ranked")
    hubs = staged(ranked.groupBy("bucket").agg(
        F.max(F.struct("reach", (-F.col("node")).alias("order"))).alias("top"))
        .select("bucket", F.col("top.reach").alias("hub_reach"), (-F.col("top.order")).alias("hub")), "hubs")
    first = (ranked.join(hubs, "bucket").where("node != hub")
             .groupBy("node", "hub", "hub_reach").agg(F.count("*").alias("shared"))
             .groupBy("node").agg(F.max_by("hub", F.struct("shared", "hub_reach", "hub")).alias("hub")))
    first = staged(first.select(F.col("hub").alias("a"), F.col("node").alias("b")), "first-pairs")
    wanted = reach.select("node").join(classes.select("node", "id", "set_1"), "node")
    sets = staged(text.join(wanted, "id").select("node", "set_1", "text").mapInArrow(_sets, "node long, shingles binary")
                  .dropDuplicates(["node"]), "shingle-sets")
    links = staged(_confirm(first, sets), "links")
    labels = connected_components(links)
    links = links.unionAll(staged(_open_links(members.select("node", "bucket"), labels, classes, sets), "more-links"))
    # Ids with several texts join the classes of these.
    named = sketches.where("id IS NOT NULL").join(classes.select(*same_set, "node"), same_set).select("id", "node")
    shared = named.groupBy("id").agg(F.min("node").alias("a"), F.max("node").alias("last")).where("a != last")
    links = links.unionAll(named.join(shared, "id").select("a", F.col("node").alias("b")))
    labels = connected_components(links)
    grouped = classes.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    answers = grouped.join(least, "component").select(*same_set, "component_id")
    component = F.coalesce("component_id", "id")
    return sketches.drop("registers").join(answers, same_set, "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate components over all documents."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates; texts without words all stay.

    Different texts with one id stay or go together. Of rows with the same id and text, one stays. Rows without an id stay.
    """
    found = near_duplicates(docs)
    gone = staged(found.where(~F.col("kept")).select(F.col("doc_id").alias("gone")).distinct(), "near-copies")
    kept = docs.join(gone, docs["doc_id"] == gone["gone"], "left_anti")
    # Only texts whose id repeats need to meet.
    again = staged(docs.groupBy(F.col("doc_id").alias("again")).agg(F.count("*").alias("rows")).where("rows > 1 AND again IS NOT NULL")
                   .select("again"), "repeated-ids")
    repeated = docs["doc_id"] == again["again"]
    return kept.join(again, repeated, "left_anti").unionAll(kept.join(again, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))
