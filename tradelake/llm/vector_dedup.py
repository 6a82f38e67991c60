"""Near-duplicate vectors by an inverted multi-index.

Two vectors are linked when their cosine similarity is at least 0.9. The steps:

1. k-means learns one codebook for each half of the vectors, from a bounded sample. The product of both is a
   grid of cells, and every vector lies in one of them.
2. Within a cell, vectors close to a leader form a ball so narrow that all its members are linked with each other. A
   group of millions of near copies thus becomes a few balls, and pairs within it are counted, not listed.
3. Every vector visits the cells nearest to it, in the order of the summed distance of both halves. The number of visits is
   chosen so that the target share of pairs at the threshold itself is found; closer pairs are missed more rarely still.
4. A ball that lies wholly within or beyond the threshold is decided at once. Of all others, each member is compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.components import connected_components
from tradelake.llm.storage import read_table, staged

MIN_COSINE = 0.9
TARGET_RECALL = 0.98
SAMPLE_ROWS = 20_000
"""Vectors that train the codebooks, picked by hash; every vector is indexed and searched."""
PROBES = 1000
CELL_ROWS = 8
MAX_CODES = 4096
REGION_ROWS = 50_000
ROUNDING = 1e-7
LINKED_ANGLE = float(np.arccos(MIN_COSINE))


def unit_rows(column: pa.Array) -> np.ndarray:
    """The vectors of a list column as rows of length 1, in double precision."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _codebook(points: np.ndarray, codes: int, rng: np.random.Generator) -> np.ndarray:
    """k-means centres, sorted along the main direction so that near centres tend to have near numbers."""
    centres = points[rng.choice(len(points), codes, replace=False)]
    for _ in range(8):
        nearest = _distances(points, centres).argmin(axis=1)
        order = np.argsort(nearest, kind="stable")
        used, first = np.unique(nearest[order], return_index=True)
        centres[used] = np.add.reduceat(points[order], first) / np.diff([*first, len(points)])[:, None]
    main = np.linalg.svd(centres - centres.mean(axis=0), full_matrices=False)[2][0]
    return centres[np.argsort(centres @ main)]


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, less a term that is equal for all centres."""
    return (centres**2).sum(axis=1) - 2 * points @ centres.T


class Grid:
    """Two codebooks, the cells they span, and how many cells a search visits."""

    def __init__(self, sample: np.ndarray, rows: int) -> None:
        rng = np.random.default_rng(20250302)
        self.half = sample.shape[1] // 2
        self.codes = max(1, min(MAX_CODES, len(sample) // 4, int((rows / CELL_ROWS) ** 0.5)))
        self.regions = max(1, min(self.codes, rows // REGION_ROWS))
        self.books = [_codebook(part.copy(), self.codes, rng) if part.shape[1] else np.zeros((self.codes, 0))
                      for part in (sample[:, :self.half], sample[:, self.half:])]
        self.visits = self._enough_visits(sample[rng.permutation(len(sample))[:PROBES]], rng)

    def distances(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _distances(rows[:, :self.half], self.books[0]), _distances(rows[:, self.half:], self.books[1])

    def home(self, rows: np.ndarray) -> np.ndarray:
        first, second = self.distances(rows)
        return first.argmin(axis=1) * self.codes + second.argmin(axis=1)

    def region(self, cells: np.ndarray) -> np.ndarray:
        return cells // self.codes * self.regions // self.codes

    def _enough_visits(self, probes: np.ndarray, rng: np.random.Generator) -> int:
        """Cells to visit until the target share of partners at the threshold is met, each in a random direction."""
        away = rng.normal(size=probes.shape)
        away -= (away * probes).sum(axis=1, keepdims=True) * probes
        away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
        homes = self.home(MIN_COSINE * probes + (1 - MIN_COSINE**2) ** 0.5 * away)
        ranks = []
        for first, second, home in zip(*self.distances(probes), homes, strict=True):
            reach = first[home // self.codes] + second[home % self.codes]
            ranks.append(np.searchsorted(np.sort(second), reach - first + 1e-12, side="right").sum())
        return int(np.quantile(ranks, TARGET_RECALL, method="higher"))

    def nearest(self, rows: np.ndarray) -> np.ndarray:
        """Multi-sequence traversal: the cells of lowest summed distance for each row, its own included.

        The cell of the a-th nearest code of one half and the b-th of the other comes after a * b - 1 others at
        least, so only cells with a * b within the number of visits need a look.
        """
        ranks = np.array([(a, b) for a in range(min(self.visits, self.codes))
                          for b in range(min(self.visits // (a + 1), self.codes))]).T
        out = np.empty((len(rows), min(self.visits, ranks.shape[1])), np.int64)
        for at in range(0, len(rows), 1024):
            first, second = self.distances(rows[at:at + 1024])
            codes = [np.argsort(d, axis=1)[:, :self.visits] for d in (first, second)]
            near = [np.take_along_axis(d, c, axis=1) for d, c in zip((first, second), codes, strict=True)]
            total = near[0][:, ranks[0]] + near[1][:, ranks[1]]
            best = np.argpartition(total, out.shape[1] - 1, axis=1)[:, :out.shape[1]]
            out[at:at + 1024] = (np.take_along_axis(codes[0], ranks[0][best], axis=1) * self.codes
                                 + np.take_along_axis(codes[1], ranks[1][best], axis=1))
        return out


def _homes(grid: Grid) -> Callable:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = grid.home(unit_rows(batch.column("vec")))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells), pa.array(grid.region(cells))],
                                                 [*batch.schema.names, "cell", "region"])
    return place


def _searches(grid: Grid) -> Callable:
    """One row for each vector and region that it visits."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                regions = np.sort(grid.region(grid.nearest(unit_rows(batch.column("vec")))), axis=1)
                new = np.ones(regions.shape, bool)
                new[:, 1:] = regions[:, 1:] != regions[:, :-1]
                row, at = np.nonzero(new)
                taken = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(regions[row, at])], [*batch.schema.names, "region"])
    return spread


def _balls(table: pa.Table) -> pa.Table:
    """Gather the vectors of each cell around leaders; a ball's members are all linked with each other."""
    table = table.sort_by([("cell", "ascending"), ("node", "ascending")])
    rows, cells = unit_rows(table.column("vec")), table.column("cell").to_numpy()
    leader, radius = np.full(len(rows), -1), np.zeros(len(rows))
    bounds = np.flatnonzero(np.diff(cells, prepend=-1, append=-1))
    for start, stop in zip(bounds[:-1], bounds[1:], strict=True):
        open_rows = np.arange(start, stop)
        while len(open_rows):
            angle = np.arccos(np.clip(rows[open_rows] @ rows[open_rows[0]], -1, 1))
            angle[0] = 0
            near = angle <= LINKED_ANGLE / 2 - ROUNDING
            leader[open_rows[near]], radius[open_rows[0]] = open_rows[0], angle[near].max()
            open_rows = open_rows[~near]
    nodes, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
    weight = np.bincount(leader, copies, len(rows)).astype(np.int64)
    return pa.table({"node": nodes, "ball": nodes[leader], "copies": copies, "vec": table.column("vec"), "cell": cells,
                     "region": table.column("region"), "radius": radius, "weight": weight})


def _compare(grid: Grid) -> Callable:
    def search(table: pa.Table) -> pa.Table:
        """Links of the searching vectors with the balls of one region.

        Yields ``found`` vectors linked for each ``node`` with one linked ball, further rows that connect the balls it is linked with, and
        ``open`` rows for balls whose members need a look.
        """
        asks = table.filter(table.column("asks"))
        held = table.filter(pa.compute.invert(table.column("asks"))).sort_by("cell")
        empty = np.zeros(0, np.int64)
        a, b, found, undecided = [empty], [empty], [empty], [empty.astype(bool)]
        if asks.num_rows and held.num_rows:
            centres, radius = unit_rows(held.column("vec")), held.column("radius").to_numpy()
            balls, weight = held.column("node").to_numpy(), held.column("weight").to_numpy()
            cells, first = np.unique(held.column("cell").to_numpy(), return_index=True)
            ends = np.append(first[1:], held.num_rows)
            nodes, rows = asks.column("node").to_numpy(), unit_rows(asks.column("vec"))
            for at in range(0, len(rows), 4096):
                part = rows[at:at + 4096]
                near = grid.nearest(part)
                place = np.minimum(np.searchsorted(cells, near), len(cells) - 1)
                row, visit = np.nonzero(cells[place] == near)
                cell = place[row, visit]
                order = np.argsort(cell, kind="stable")
                row, cell = row[order], cell[order]
                pairs: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
                bounds = np.flatnonzero(np.diff(cell, prepend=-1, append=-1))
                for start, stop in zip(bounds[:-1], bounds[1:], strict=True):
                    one, many = row[start:stop], slice(first[cell[start]], ends[cell[start]])
                    cosine = part[one] @ centres[many].T
                    i, j = np.nonzero(cosine >= np.cos(np.minimum(LINKED_ANGLE + radius[many] + ROUNDING, np.pi)))
                    pairs.append((one[i], j + many.start, cosine[i, j]))
                i, j, cosine = (np.concatenate(c) for c in zip(*pairs, strict=True)) if pairs else (empty, empty, np.zeros(0))
                single = radius[j] == 0
                sure = np.where(single, cosine >= MIN_COSINE,
                                np.arccos(np.clip(cosine, -1, 1)) + radius[j] <= LINKED_ANGLE - ROUNDING)
                maybe = ~sure & ~single
                a.append(nodes[at + i[maybe]])
                b.append(balls[j[maybe]])
                found.append(np.zeros(maybe.sum(), np.int64))
                undecided.append(np.ones(maybe.sum(), bool))
                i, j = i[sure], j[sure]
                if len(i):
                    order = np.argsort(i, kind="stable")
                    i, j = i[order], j[order]
                    start = np.flatnonzero(np.diff(i, prepend=-1))
                    main = np.repeat(j[start], np.diff([*start, len(i)]))
                    others = np.unique(np.stack([main, j])[:, main != j], axis=1)
                    a += [nodes[at + i[start]], balls[others[0]]]
                    b += [balls[j[start]], balls[others[1]]]
                    found += [np.add.reduceat(weight[j], start), np.zeros(others.shape[1], np.int64)]
                    undecided.append(np.zeros(len(start) + others.shape[1], bool))
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b), "found": np.concatenate(found).astype(np.int64),
                         "open": np.concatenate(undecided)})
    return search


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            cosine = (unit_rows(batch.column("vec_a")) * unit_rows(batch.column("vec_b"))).sum(axis=1)
            yield batch.select(["a", "b", "found"]).filter(pa.array(cosine >= MIN_COSINE))


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector with its number of links and its component of linked vectors.

    Columns: the id, ``n_links`` (other rows linked directly), ``component_id`` (smallest id reachable) and ``kept`` (whether this is that id).
    Vectors that are NULL, empty or zero, hold NULL or non-finite numbers, or differ in length from most others link with nothing.
    Repeated rows count each as another vector. Vectors that share an id belong to one component. Other columns are ignored.
    """
    vec = F.col("vec")
    finite = F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vec")).select(
        "id", "vec", F.xxhash64("vec").alias("key_1"), F.xxhash64(F.lit(1), "vec").alias("key_2"))
    usable = rows.where(vec.isNotNull() & finite & F.exists(vec, lambda x: x != 0))
    sizes = usable.groupBy(F.size("vec").alias("n")).count().orderBy(F.desc("count"), "n").first()
    classes = staged(
        usable.where(F.size("vec") == (sizes["n"] if sizes else 0)).groupBy("key_1", "key_2").agg(
            F.count("*").alias("copies"), F.min("id").alias("id"), F.first("vec").alias("vec"))
        .withColumn("node", F.monotonically_increasing_id()), "vector-classes")
    if not sizes:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"),
                           F.lit(True).alias("kept"))
    sample = classes.orderBy(F.xxhash64("key_1"), "key_2").limit(SAMPLE_ROWS).select("vec").toArrow()
    grid = Grid(unit_rows(sample.column("vec")), classes.count())

    kind = classes.schema["vec"].dataType.simpleString()
    points = classes.select("node", "copies", "vec")
    homes = points.mapInArrow(_homes(grid), f"node long, copies long, vec {kind}, cell long, region long")
    parts = staged(homes.groupBy("region").agg(F.ceil(F.count("*") / REGION_ROWS).cast("int").alias("parts")), "regions")
    part = F.pmod(F.xxhash64("node"), "parts").cast("int").alias("part")
    balls = staged(
        homes.join(parts, "region").select("node", "copies", "vec", "cell", "region", part).groupBy("region", "part").applyInArrow(
            _balls, f"node long, ball long, copies long, vec {kind}, cell long, region long, radius double, weight long"), "balls")
    held = balls.where("node = ball").join(parts, "region").select(
        "region", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "node", "vec", "cell", "radius", "weight",
        F.lit(False).alias("asks"))
    none = F.lit(None)
    asks = (points.select("node", "vec").mapInArrow(_searches(grid), f"node long, vec {kind}, region long").join(parts, "region")
            .select("region", part, "node", "vec", none.cast("long").alias("cell"), none.cast("double").alias("radius"),
                    none.cast("long").alias("weight"), F.lit(True).alias("asks")))
    links = staged(held.unionAll(asks).groupBy("region", "part")
                   .applyInArrow(_compare(grid), "a long, b long, found long, open boolean"), "vector-links")
    near = links.where("NOT open").drop("open")
    doubtful = links.where("open").select("a", F.col("b").alias("ball"))
    checked = staged(
        doubtful.join(points.select(F.col("node").alias("a"), F.col("vec").alias("vec_a")), "a")
        .join(balls.select("ball", F.col("node").alias("b"), F.col("vec").alias("vec_b"), F.col("copies").alias("found")), "ball")
        .select("a", "b", "found", "vec_a", "vec_b").mapInArrow(_linked, "a long, b long, found long"), "checked-links")
    near = near.unionAll(checked)
    counts = near.groupBy(F.col("a").alias("node")).agg(F.sum("found").alias("found"))

    # One id may belong to several vectors; these are joined into one component.
    named = rows.where("id IS NOT NULL").join(classes.select("key_1", "key_2", "node"), ["key_1", "key_2"]).select("id", "node")
    shared = named.groupBy("id").agg(F.min("node").alias("a"), F.max("node").alias("last")).where("a != last")
    labels = connected_components(near.select("a", "b").unionAll(named.join(shared, "id").select("a", F.col("node").alias("b"))))
    whole = (classes.join(labels, "node", "left").join(counts, "node", "left")
             .select("key_1", "key_2", "id", "found", F.coalesce("component", "node").alias("component")))
    least = whole.groupBy("component").agg(F.min("id").alias("component_id"))
    answers = whole.join(least, "component").select("key_1", "key_2", "found", "component_id")
    component = F.coalesce("component_id", "id")
    return rows.join(answers, ["key_1", "key_2"], "left").select(
        F.col("id").alias(id_col), F.coalesce(F.col("found") - 1, F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate components over all embeddings."""
    return similar_vectors(read_table(spark, sf_dir, "embeddings"))
