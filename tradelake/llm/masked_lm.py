"""Language-model scores by masked pseudo-likelihood.

A small network predicts every word from the two words on each side of it. A document's score is the sum
of the log-probabilities of all its words. The network is trained here in numpy, on the whole
corpus: each task trains a copy on its own texts, and the copies are averaged between passes.

Words are coded as one of 64 classes and one of 64 members. Frequent words have a code of their own; rare ones
share codes by hash, and each has its own share of its code's count in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.storage import read_table, staged
from tradelake.llm.words import NOT_WORD, mix, slices, word_hashes

SIDE = 64
CODES = SIDE * SIDE
OWN_CODES = 3072
"""Words with a code of their own; the other 1024 codes are shared."""
EDGE = CODES
"""Stands for the words before the start and after the end of a text."""
AROUND = (-2, -1, 1, 2)
EMBEDDING, HIDDEN = 16, 32
PASSES = 2
"""Each pass masks, and so trains on, another part of the words; together they take every word once."""
TRAIN_ROWS = 1024
SCORE_ROWS = 1024
STEP = 2.0
CONTEXT_STEP = 100
"""A word is in few contexts of a batch, so its vector takes larger steps."""

SHAPES = {
    "context": (CODES + 1, EMBEDDING), "inner": (EMBEDDING * len(AROUND), HIDDEN), "inner_bias": (HIDDEN,),
    "classes": (HIDDEN, SIDE), "class_bias": (SIDE,), "members": (HIDDEN, SIDE), "member_bias": (SIDE, SIDE),
    "class_shift": (SIDE, HIDDEN),
}


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def subtract_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Subtract each row of ``values`` from its row of ``table``; rows may repeat.

    ``np.subtract.at`` is several times as fast on single numbers as on rows.
    """
    width = table.shape[1]
    np.subtract.at(table.reshape(-1), (rows.reshape(-1, 1) * width + np.arange(width)).ravel(), values.ravel())


@dataclass
class Codes:
    """Codes of words, and how often the words of each code occur."""

    words: np.ndarray
    counts: np.ndarray

    def __post_init__(self):
        size = 1 << 20
        self._code = np.full(size, -1, np.int16)
        self._word = np.zeros(size, np.uint64)
        slot = (self.words % np.uint64(size)).astype(np.int64)[::-1]  # the most frequent word wins a slot
        self._code[slot] = np.arange(len(self.words), dtype=np.int16)[::-1]
        self._word[slot] = self.words[::-1]
        lost = np.flatnonzero(self.encode(self.words) != np.arange(len(self.words)))
        np.add.at(self.counts, shared_code(self.words[lost]).astype(np.int64), self.counts[lost])
        self.counts[lost] = 0

    def encode(self, words: np.ndarray) -> np.ndarray:
        slot = (words % np.uint64(len(self._code))).astype(np.int64)
        own = self._word[slot] == words
        return np.where(own, self._code[slot], shared_code(words)).astype(np.int64)


def shared_code(words: np.ndarray) -> np.ndarray:
    return OWN_CODES + (words >> np.uint64(40)) % np.uint64(CODES - OWN_CODES)


@dataclass
class Vocabulary:
    """The codes, which every task holds, and the stored table of all words with their counts."""

    codes: Codes
    times: DataFrame


class WindowNetwork:
    def __init__(self, parameters: dict[str, np.ndarray]):
        self.p = parameters

    @classmethod
    def fresh(cls, counts: np.ndarray, seed: int = 7) -> WindowNetwork:
        """Random weights; the biases start from the codes' frequencies."""
        rng = np.random.default_rng(seed)
        p = {k: (rng.standard_normal(shape) * 0.1).astype(np.float32) for k, shape in SHAPES.items()}
        table = counts.reshape(SIDE, SIDE) + 0.1
        p["class_bias"] = np.log(table.sum(1) / table.sum()).astype(np.float32)
        p["member_bias"] = np.log(table / table.sum(1, keepdims=True)).astype(np.float32)
        p["class_shift"] *= 0
        p["inner_bias"] *= 0
        return cls(p)

    def _forward(self, context: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, ...]:
        p = self.p
        x = p["context"].take(context, axis=0).reshape(len(context), -1)
        hidden = np.tanh(x @ p["inner"] + p["inner_bias"])
        group = target // SIDE
        by_class = _softmax(hidden @ p["classes"] + p["class_bias"])
        shifted = hidden + p["class_shift"].take(group, axis=0)
        by_member = _softmax(shifted @ p["members"] + p["member_bias"].take(group, axis=0))
        return x, hidden, shifted, by_class, by_member

    def log_probability(self, context: np.ndarray, target: np.ndarray) -> np.ndarray:
        p, row, group = self.p, np.arange(len(target)), target // SIDE
        hidden = np.tanh(p["context"].take(context, axis=0).reshape(len(context), -1) @ p["inner"] + p["inner_bias"])
        by_class = hidden @ p["classes"] + p["class_bias"]
        hidden += p["class_shift"].take(group, axis=0)
        by_member = hidden @ p["members"] + p["member_bias"].take(group, axis=0)
        chosen = by_class[row, group] + by_member[row, target % SIDE]
        # Scores are sums of a few small terms, so exponentials cannot overflow.
        return chosen - np.log(np.exp(by_class, out=by_class).sum(1)) - np.log(np.exp(by_member, out=by_member).sum(1))

    def train(self, context: np.ndarray, target: np.ndarray, step: float = STEP) -> None:
        """One step of gradient descent on a batch."""
        p, row = self.p, np.arange(len(target))
        x, hidden, shifted, by_class, by_member = self._forward(context, target)
        group, member = target // SIDE, target % SIDE
        by_class[row, group] -= 1
        by_member[row, member] -= 1
        to_shifted = by_member @ p["members"].T
        to_inner = (by_class @ p["classes"].T + to_shifted) * (1 - hidden * hidden)
        to_context = to_inner @ p["inner"].T
        rate = np.float32(step / len(target))
        p["classes"] -= rate * (hidden.T @ by_class)
        p["class_bias"] -= rate * by_class.sum(0)
        p["members"] -= rate * (shifted.T @ by_member)
        subtract_rows(p["member_bias"], group, rate * by_member)
        subtract_rows(p["class_shift"], group, rate * to_shifted)
        p["inner"] -= rate * (x.T @ to_inner)
        p["inner_bias"] -= rate * to_inner.sum(0)
        subtract_rows(p["context"], context, CONTEXT_STEP * rate * to_context)

    def flat(self) -> np.ndarray:
        return np.concatenate([self.p[k].ravel() for k in SHAPES])

    @classmethod
    def from_flat(cls, values: np.ndarray) -> WindowNetwork:
        p, at = {}, 0
        for k, shape in SHAPES.items():
            size = int(np.prod(shape))
            p[k], at = values[at:at + size].reshape(shape).astype(np.float32), at + size
        return cls(p)


def _windows(codes: np.ndarray, offsets: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Codes around the given positions; places outside the position's own text hold EDGE."""
    row = np.searchsorted(offsets, at, side="right") - 1
    start, stop = offsets[row], offsets[row + 1]
    near = at[:, None] + np.array(AROUND)
    inside = (near >= start[:, None]) & (near < stop[:, None])
    return np.where(inside, codes[np.clip(near, 0, len(codes) - 1)], EDGE)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words, counts = np.unique(word_hashes(batch.column("text"), NOT_WORD)[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "times"])


def learn_vocabulary(texts: DataFrame) -> Vocabulary:
    """Count every word of the corpus; the driver receives only the frequent ones and a sum per shared code."""
    counted = staged(texts.mapInArrow(_count_words, "word long, times long")
                     .groupBy("word").agg(F.sum("times").alias("times")), "word-counts")
    top = counted.orderBy(F.desc("times"), "word").limit(OWN_CODES).collect()
    words = np.array([r.word for r in top], np.int64).view(np.uint64)
    counts = np.zeros(CODES)
    counts[:len(top)] = [r.times for r in top]
    if len(top) == OWN_CODES:
        last = top[-1]
        code = F.lit(OWN_CODES) + F.pmod(F.shiftrightunsigned("word", 40), F.lit(CODES - OWN_CODES))
        rare = counted.where((F.col("times") < last.times) | ((F.col("times") == last.times) & (F.col("word") > last.word)))
        for r in rare.groupBy(code.alias("code")).agg(F.sum("times").alias("times")).collect():
            counts[r.code] = r.times
    return Vocabulary(Codes(words, counts), counted)


def masked_places(words: np.ndarray, turn: int, passes: int) -> np.ndarray:
    """Places of the words that a pass trains on."""
    place = np.arange(len(words), dtype=np.uint64)
    return np.flatnonzero(mix(words ^ mix(place)) % np.uint64(passes) == turn)


def train(texts: DataFrame, vocabulary: Vocabulary, passes: int = PASSES) -> WindowNetwork:
    """Train on every text. Each task's copy weighs as much as the words it was trained on."""
    known = vocabulary.codes
    network = WindowNetwork.fresh(known.counts)
    for turn in range(passes):
        start = network.flat()

        def copies(batches: Iterator[pa.RecordBatch], turn: int = turn, start: np.ndarray = start):
            own, seen = WindowNetwork.from_flat(start), 0
            for batch in slices(batches, "text"):
                words, offsets = word_hashes(batch.column("text"), NOT_WORD)
                if not len(words):
                    continue
                codes = known.encode(words)
                masked = masked_places(words, turn, passes)
                masked = masked[np.argsort(mix(masked.astype(np.uint64)))]
                for first in range(0, len(masked), TRAIN_ROWS):
                    at = masked[first:first + TRAIN_ROWS]
                    own.train(_windows(codes, offsets, at), codes[at], STEP * min(1.0, len(at) / TRAIN_ROWS) / (turn + 1))
                seen += len(masked)
            if seen:
                values = own.flat().astype(np.float64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(values))), pa.array(values * seen), pa.array(np.full(len(values), seen))],
                    ["slot", "value", "weight"])

        # One row per parameter and task, summed in parallel; the driver receives one row per parameter.
        mean = (texts.mapInArrow(copies, "slot long, value double, weight long").groupBy("slot")
                .agg((F.sum("value") / F.sum("weight")).alias("value"))).toPandas()
        if len(mean):
            network = WindowNetwork.from_flat(mean.sort_values("slot").value.to_numpy())
    return network


def score_documents(docs: DataFrame, vocabulary: Vocabulary, network: WindowNetwork,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``n_words``, ``log_prob`` (sum over all words) and ``mean_log_prob`` of whole texts.

    Texts without words, and NULL ones, have a ``log_prob`` of 0 and no mean. A word that the vocabulary
    lacks counts as seen once. Other columns are ignored.
    """
    known = vocabulary.codes
    shared = np.where(np.arange(CODES) < OWN_CODES, 0, np.log(np.maximum(known.counts, 1)))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, offsets = word_hashes(batch.column("text"), NOT_WORD)
            codes = known.encode(words)
            each = np.zeros(len(words) + 1)
            for first in range(0, len(words), SCORE_ROWS):
                at = np.arange(first, min(first + SCORE_ROWS, len(words)))
                each[at + 1] = network.log_probability(_windows(codes, offsets, at), codes[at]) - shared[codes[at]]
            sums = np.cumsum(each)
            rare = codes >= OWN_CODES
            ends = np.concatenate([[0], np.cumsum(rare)])[offsets].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(offsets)), pa.array(sums[offsets[1:]] - sums[offsets[:-1]]),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(words[rare].view(np.int64)))],
                ["id", "n_words", "log_prob", "rare"])

    # Stored, so that the row numbers stay the same for both uses.
    scores = staged(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        scored, "id long, n_words long, log_prob double, rare array<long>").withColumn(
        "row", F.monotonically_increasing_id()), "document-scores")
    shares = (scores.select("row", F.explode("rare").alias("word")).join(vocabulary.times, "word", "left")
              .groupBy("row").agg(F.sum(F.log(F.coalesce("times", F.lit(1)))).alias("share")))
    log_prob = F.col("log_prob") + F.coalesce("share", F.lit(0.0))
    return scores.join(shares, "row", "left").select(
        F.col("id").alias(id_col), "n_words", log_prob.alias("log_prob"),
        F.when(F.col("n_words") > 0, log_prob / F.col("n_words")).alias("mean_log_prob"))


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a model of the whole corpus."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    texts = docs.select("text")
    vocabulary = learn_vocabulary(texts)
    return score_documents(docs, vocabulary, train(texts, vocabulary))
