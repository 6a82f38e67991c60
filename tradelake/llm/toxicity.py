"""Toxic passages as maximum-scoring segments.

Each word has a score: its log-odds between toxic and clean texts, with a Dirichlet prior taken from
the words' overall frequencies. Inflected and compound forms also count under their first bytes. A linear scan finds every maximal segment whose total is positive.
Extreme-value statistics say how likely a clean text of that length holds such a segment by chance,
and the significant segments together give the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.language import held_out
from tradelake.llm.storage import read_table, staged
from tradelake.llm.words import LOWER, NOT_WORD, hash_spans, slices, text_bytes, word_spans

WORD_BINS = 1 << 18
STEM_BYTES = 6
"""Forms that share so many first bytes also share a score; the higher of word and stem holds."""
PRIOR_WORDS = 500.0
"""Weight of the prior, in words."""
CONFIDENCE = 2.5
"""Standard errors taken off a word's log-odds, so that rare words never score high."""
DRIFT = 0.5
"""Taken off every word's score, so that clean text drifts down and segments stay short."""
TRAINING_ROWS = 100_000
"""About so many labelled texts, at most, are learned from."""
CALIBRATION_ROWS = 20_000
MIN_EXCESS = 0.0
"""Excess over the highest chance score, in natural log units, from which a segment is significant."""


def word_scores(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Score of each word bin from its counts in toxic and clean texts."""
    total = toxic + clean
    prior = PRIOR_WORDS * (total + 0.01) / (total + 0.01).sum()
    t, c = toxic + prior, clean + prior
    odds = np.log(t / (t.sum() - t)) - np.log(c / (c.sum() - c))
    error = np.sqrt(1 / t + 1 / c)
    return np.sign(odds) * np.maximum(0, np.abs(odds) - CONFIDENCE * error) - DRIFT


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score) of a sequence, in linear time.

    Only positive items open a segment. Each candidate remembers the sums before and after it; a
    new one joins with the latest earlier candidate that starts lower, if it also ends higher.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum after, link to a lower start
    for at in np.flatnonzero(scores > 0).tolist():
        start, end, before, after = at, at + 1, float(sums[at]), float(sums[at + 1])
        link = len(found) - 1
        while True:
            while link >= 0 and found[link][2] >= before:
                link = found[link][4]
            if link < 0 or found[link][3] >= after:
                break
            start, before, below = found[link][0], found[link][2], found[link][4]
            del found[link:]
            link = below
        found.append((start, end, before, after, link))
    return [(start, end, after - before) for start, end, before, after, _ in found]


@dataclass
class ToxicityModel:
    scores: np.ndarray
    rate: float = 1.0
    """Gumbel rate of the highest segment score in clean text."""
    log_scale: float = 0.0
    slope: float = 1.0
    offset: float = 0.0

    def word_scores(self, bins: np.ndarray) -> np.ndarray:
        return self.scores[bins].max(axis=1)

    def passages(self, bins: np.ndarray) -> tuple[list[tuple[int, int, float]], float]:
        """Significant segments of a text's words, and the sum of their excesses over chance."""
        scores = self.word_scores(bins)
        least = (np.log(max(len(bins), 1)) + self.log_scale + MIN_EXCESS) / self.rate
        found = [s for s in maximal_segments(scores) if s[2] > least]
        return found, sum(self.rate * (s[2] - least) for s in found)

    def probability(self, excess: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.log1p(excess) + self.offset, -30, 30)))


def _bins(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Bins of each word and of its stem (n, 2), and each row's offset in them."""
    data, offsets = text_bytes(batch.column("text"))
    data = LOWER[data]
    starts, ends = word_spans(data, offsets, NOT_WORD)
    forms = [hash_spans(data, starts, ends), hash_spans(data, starts, np.minimum(ends, starts + STEM_BYTES))]
    return (np.stack(forms, 1) % np.uint64(WORD_BINS)).astype(np.int64), np.searchsorted(starts, offsets)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each label that hold a word, summed per batch."""
    for batch in slices(batches, "text"):
        bins, offsets = _bins(batch)
        rows = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
        held = np.unique(rows[:, None] * WORD_BINS + bins)
        toxic = batch.column("toxic").to_numpy(False)[held // WORD_BINS]
        keys, counts = np.unique(held % WORD_BINS * 2 + toxic, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys // 2), pa.array(keys % 2), pa.array(counts)], ["bin", "toxic", "texts"])


def _fit_gumbel(best: np.ndarray, words: np.ndarray) -> tuple[float, float]:
    """Rate and log scale by moments, of the highest segment score less log(words) / rate."""
    rate = 1.0
    for _ in range(30):
        rest = best - np.log(np.maximum(words, 1)) / rate
        rate = 0.5 * rate + 0.5 * min(20.0, np.pi / np.sqrt(6) / max(rest.std(), 1e-3))
    rest = best - np.log(np.maximum(words, 1)) / rate
    return float(rate), float(rate * rest.mean() - np.euler_gamma)


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset by Newton's method, with a weak pull to 0."""
    design, w = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        w = w - np.linalg.solve(hessian, design.T @ (p - y) + 0.1 * w)
    return float(w[0]), float(w[1])


def train(labelled: DataFrame, calibration_rows: int = CALIBRATION_ROWS) -> ToxicityModel:
    """Learn from ``text`` and ``toxic`` (0 or 1). Word counts cover all rows, each distinct text once.

    Only the calibration of scores uses a sample, of about ``calibration_rows`` texts picked by hash.
    """
    rows = staged(labelled.where("toxic IN (0, 1)").select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("long"))
                  .withColumn("mark", F.xxhash64("text")).dropDuplicates(["mark", "toxic"]), "labelled")
    counts = np.zeros((2, WORD_BINS))
    summed = (rows.select("text", "toxic").mapInArrow(_word_counts, "bin long, toxic long, texts long")
              .groupBy("bin", "toxic").agg(F.sum("texts").alias("texts")))
    for r in summed.collect():  # at most two rows a bin
        counts[r.toxic, r.bin] = r.texts
    model = ToxicityModel(word_scores(counts[1], counts[0]))

    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            bins, offsets = _bins(batch)
            tops = [[s[2] for s in maximal_segments(model.word_scores(bins[a:b]))] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array(np.diff(offsets)), pa.array(tops, pa.list_(pa.float64()))],
                ["toxic", "words", "tops"])

    total = max(1, rows.count())
    sample = rows.where(F.pmod("mark", F.lit(1_000_000)) < F.lit(1e6 * calibration_rows / total))
    seen = sample.select("text", "toxic").mapInArrow(highest, "toxic long, words long, tops array<double>").toPandas()
    if not len(seen) or seen.toxic.nunique() < 2:
        model.slope, model.offset = 0.0, -30.0 if not len(seen) or not seen.toxic.iloc[0] else 30.0
        return model
    seen = seen.sort_values(["toxic", "words"], kind="stable")
    words, best = seen.words.to_numpy(), np.array([max(t, default=0.0) for t in seen.tops])
    clean = (seen.toxic == 0).to_numpy() & (words > 0)
    model.rate, model.log_scale = _fit_gumbel(best[clean], words[clean])
    least = (np.log(np.maximum(words, 1)) + model.log_scale + MIN_EXCESS) / model.rate
    excess = np.array([sum(model.rate * (s - low) for s in t if s > low) for t, low in zip(seen.tops, least, strict=True)])
    model.slope, model.offset = _fit_logistic(np.log1p(excess), seen.toxic.to_numpy(float))
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """``text`` and ``toxic`` of about ``rows`` different labelled texts picked by hash, or of all if fewer.

    Only ids and hashes are shuffled to find them, never the texts. Rows without an id have no label.
    """
    docs = docs.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("mark"))
    known = staged(docs.select("doc_id", "mark").join(labels.where("toxic IN (0, 1)"), "doc_id")
                   .groupBy("mark", "toxic").agg(F.min("doc_id").alias("doc_id")), "known-labels")
    share = rows / max(1, known.count())
    # Salted, since the calibration draws from these texts by the plain hash.
    chosen = known.where(F.pmod(F.xxhash64("mark", F.lit(1)), F.lit(1_000_000)) < F.lit(1e6 * share))
    return docs.join(F.broadcast(chosen), ["doc_id", "mark"]).select("text", "toxic")


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score whole texts: the id, ``score`` (0 to 1) and ``passages`` (first and last word, score).

    Empty and NULL texts have no passages and get the score of a text without any.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            bins, offsets = _bins(batch)
            found = [model.passages(bins[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            score = model.probability(np.array([excess for _, excess in found]))
            spans = [[{"first_word": s, "last_word": e - 1, "score": v} for s, e, v in segments] for segments, _ in found]
            kind = pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(score), pa.array(spans, kind)], ["id", "score", "passages"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        scored, "id long, score double, passages array<struct<first_word: long, last_word: long, score: double>>"
    ).withColumnRenamed("id", id_col)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four of five folds of the labels."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic").where(~held_out(F.col("doc_id"), 5, 0))
    model = train(labelled_sample(docs, labels))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
