"""Language identification in two steps: the language family, then the language within it.

A text is a vector of hashed byte trigrams. Logistic regression picks the family. Closely related
languages of a family are told apart by linear support vector machines, one for each pair, which
vote. Both models are trained here on labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.storage import read_table
from tradelake.llm.words import BLOCK_BYTES, slices, text_bytes

FEATURES = 4096
SAMPLE_ROWS = 3000
"""About how many labelled texts the classifiers are fitted on, shared evenly between languages."""
MIN_CONFIDENCE = 0.3
UNKNOWN = "und"

# Languages by family (ISO 639-1). A language not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "fy", "lb", "yi"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "sr", "bs", "bg", "mk"),
    "baltic": ("lt", "lv"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk", "uz", "ky", "tk"),
    "indo-aryan": ("hi", "ur", "bn", "mr", "ne", "pa", "gu"),
    "semitic": ("ar", "he", "mt", "am"),
}
_FAMILY_OF = {language: family for family, members in FAMILIES.items() for language in members}


def family_of(language: str) -> str:
    return _FAMILY_OF.get(language.lower(), language)


def trigram_features(column: pa.Array) -> np.ndarray:
    """Rows of hashed trigram counts over whole texts, square-rooted and scaled to length 1.

    Letters are lower-cased; ASCII digits, punctuation and white space all count as a space.
    """
    text, offsets = text_bytes(pc.utf8_lower(column))
    counts = np.zeros(len(column) * FEATURES, np.int64)
    for start in range(0, len(text), BLOCK_BYTES):  # long texts in pieces, which share two bytes
        first, stop = max(0, start - 2), min(len(text), start + BLOCK_BYTES)
        data = text[first:stop]
        data = np.where((data < 97) | ((data > 122) & (data < 128)), 32, data).astype(np.uint32)
        bounds = np.clip(offsets, first, stop)
        rows = np.repeat(np.arange(len(column)), np.diff(bounds))
        code = data.copy()
        code[1:] += data[:-1] << 8
        code[2:] += data[:-2] << 16
        slot = (code * np.uint32(2654435761)) >> np.uint32(20)
        inside = (np.arange(first, stop) - offsets[:-1][rows] >= 2) & ((code & 0xFFFF) != 0x2020)
        inside[:start - first] = False
        counts += np.bincount(rows[inside] * FEATURES + slot[inside], minlength=len(counts))
    x = np.sqrt(counts.reshape(len(column), FEATURES)).astype(np.float32)
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-6)


def _descend(x: np.ndarray, outputs: int, slope, steps: int = 300, penalty: float = 1e-4) -> np.ndarray:
    """Weights (features + bias, outputs) by accelerated gradient descent; ``slope`` maps scores to d loss."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    weights = np.zeros((x.shape[1], outputs), np.float32)
    ahead = weights
    for step in range(steps):
        moved = ahead - 0.5 * (x.T @ slope(x @ ahead) / len(x) + penalty * ahead)
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return weights


def _apply(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return x @ weights[:-1] + weights[-1]


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    families: list[str]
    members: dict[str, list[str]]
    family_weights: np.ndarray
    duels: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    @classmethod
    def fit(cls, x: np.ndarray, languages: list[str]) -> LanguageModel:
        languages = np.array(languages, dtype=object)
        known = sorted(set(languages))
        members: dict[str, list[str]] = {}
        for language in known:
            members.setdefault(family_of(language), []).append(language)
        families = sorted(members)
        truth = np.array([families.index(family_of(language)) for language in languages])
        target = np.eye(len(families), dtype=np.float32)[truth]
        # Rows are scaled to length 1, so sharper scores need a larger step: scale the features instead.
        model = cls(families, members, _descend(4 * x, len(families), lambda s: _softmax(s) - target))
        for group in members.values():
            for first, second in combinations(group, 2):
                rows = np.isin(languages, [first, second])
                sign = np.where(languages[rows] == first, 1, -1).astype(np.float32)[:, None]
                model.duels[first, second] = _descend(
                    4 * x[rows], 1, lambda s, sign=sign: -2 * sign * np.maximum(0, 1 - sign * s))
        return model

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language of each row and a confidence between 0 and 1."""
        chance = _softmax(_apply(4 * x, self.family_weights))
        best = chance.argmax(axis=1)
        language, score = np.empty(len(x), dtype=object), chance.max(axis=1).astype(float)
        for n, family in enumerate(self.families):
            rows, group = np.flatnonzero(best == n), self.members[family]
            if not len(rows):
                continue
            votes = np.zeros((len(rows), len(group)))
            weakest = np.ones((len(rows), len(group)))
            for first, second in combinations(range(len(group)), 2):
                margin = _apply(4 * x[rows], self.duels[group[first], group[second]])[:, 0]
                won = 1 / (1 + np.exp(-4 * np.clip(margin.astype(float), -20, 20)))
                votes[:, first] += (margin > 0) + won / 1000
                votes[:, second] += (margin <= 0) + (1 - won) / 1000
                weakest[:, first] = np.minimum(weakest[:, first], won)
                weakest[:, second] = np.minimum(weakest[:, second], 1 - won)
            winner = votes.argmax(axis=1)
            language[rows] = np.array(group, dtype=object)[winner]
            score[rows] *= weakest[np.arange(len(rows)), winner]
        return language, score


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
          sample_rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """Fit the model on about ``sample_rows`` labelled texts, as many of each language as possible.

    Rows are picked by a hash of the text, each text once, so the same table gives the same model. Returns None if no
    text with a letter is labelled.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        F.col("lang").isNotNull() & has_letter(F.col("text")))
    sizes = rows.groupBy("lang").agg(F.count("*").alias("rows")).orderBy(F.desc("rows"), "lang").limit(sample_rows)
    share = F.lit(sample_rows) / F.greatest(F.lit(1), F.lit(sizes.count())) / F.col("rows")
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sample = rows.join(F.broadcast(sizes), "lang").where(draw < share).select("lang", "text").distinct()

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", max_rows=256):
            x = trigram_features(batch.column("text")).astype(np.float16)
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), pa.array([row.tobytes() for row in x], pa.binary())], ["lang", "x"])

    found = sorted((r.lang, bytes(r.x)) for r in sample.mapInArrow(features, "lang string, x binary").collect())
    if not found:
        return None
    x = np.frombuffer(b"".join(x for _, x in found), np.float16).reshape(len(found), FEATURES)
    return LanguageModel.fit(x.astype(np.float32), [language for language, _ in found])


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) to ``docs``.

    Texts that are NULL or hold no letter get ``und`` with score 0, and so does every text if there
    is no model. All other columns pass through; existing columns of the two names are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score")
    if model is None:
        return docs.select("*", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("lang_score"))

    @F.arrow_udf("lang_pred string, lang_score double")
    def predicted(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [model.predict(trigram_features(b.column("text"))) for b in slices([batch], "text", max_rows=256)]
        language, score = (np.concatenate([part[n] for part in parts]) if parts else [] for n in (0, 1))
        return pa.StructArray.from_arrays([pa.array(language, pa.string()), pa.array(score, pa.float64())], ["lang_pred", "lang_score"])

    found, lettered = predicted(F.col(text_col)), has_letter(F.col(text_col))
    return docs.withColumn("_found", found).select(
        *[docs[c] for c in docs.columns],
        F.when(lettered, F.col("_found.lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(lettered, F.col("_found.lang_score")).otherwise(0.0).alias("lang_score"))


def held_out(id_col: Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    tested = held_out(F.col("doc_id"), 4, 2)
    model = train(docs.where(~tested))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", tested.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose language is recognised; texts without letters or of no learned language go."""
    found = identify(docs, train(docs))
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= MIN_CONFIDENCE)).select(*docs.columns)
