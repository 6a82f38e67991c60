"""Removal of lines that follow a template found in many documents.

Lines are sorted into a tree of fixed depth, as log parsers do: by their number of words, then by their
first two words. Within a leaf, words with digits are variable fields, and so may be one run of up to a
quarter of the words. Lines alike in everything else share a template. A template found in several
documents stays in the first of them only. Lines with hardly a fixed word, such as rows of figures, must be
alike in every word, and so must short ones. Long lines that are so stay in the first document even if only one other has them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.storage import read_table, staged
from tradelake.llm.words import LOWER, hash_spans, mix, slices, text_bytes, word_spans

MIN_WORDS = 5
"""Shorter lines have no template; they recur only if they are alike in every word."""
LEADING_WORDS = 2
VARIABLE_SHARE = 4
"""One run of words, at most one in so many, may differ between lines of a template."""
MIN_FIXED_WORDS = 3
"""Words with letters and no digits that a template needs; else its lines have only their form in common."""
MIN_DOCUMENTS = 3
LONG_WORDS = 50
"""Lines of so many words are no coincidence: an equal one in a second document is a copy."""

_NEWLINE = 10
_FIELD = np.uint64(0x2545F4914F6CDD1D)
_BYTES = np.arange(256)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_LETTER = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) | (_BYTES >= 128)


def line_templates(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, line number and template hash for every line with a letter or ``MIN_WORDS`` words, and if it is a long line's own.

    A line has one hash for each run of words that may vary. Positions weigh into the hash, so a run
    is left out by subtracting its part from the line's sum. Where that leaves too few fixed words, the hash
    is that of the whole line with its digits. Short lines, and thus those in scripts without spaces, have that hash only, and long
    lines have it besides the others.
    """
    starts, ends = word_spans(data, offsets)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool)
    digits, letters = (np.concatenate([[0], np.cumsum(kind[data])]) for kind in (_DIGIT, _LETTER))
    field = digits[ends] > digits[starts]
    plain = np.concatenate([[0], np.cumsum(~field & (letters[ends] > letters[starts]))])
    own = hash_spans(LOWER[data], starts, ends)
    breaks = np.concatenate([[0], np.cumsum(data == _NEWLINE)])
    row = np.searchsorted(offsets, starts, side="right") - 1
    line = breaks[starts] - breaks[offsets[row]]
    new = np.concatenate([[True], (row[1:] != row[:-1]) | (line[1:] != line[:-1])])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(starts)))
    place = np.arange(len(starts)) - np.repeat(first, count)
    place = mix(place.astype(np.uint64) + np.uint64(1))
    sums, full = (np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(word + place), dtype=np.uint64)])
                  for word in (np.where(field, _FIELD, own), own))
    whole = mix(full[first + count] - full[first] + mix(~count.astype(np.uint64)))
    short = (count < MIN_WORDS) & (letters[ends[first + count - 1]] > letters[starts[first]])
    short_first, short_whole = first[short], whole[short]
    keep = count >= MIN_WORDS
    first, count, whole = first[keep], count[keep], whole[keep]
    width = np.maximum(1, count // VARIABLE_SHARE)
    runs = -(-(count - LEADING_WORDS) // width)
    at = np.repeat(np.arange(len(first)), runs)
    turn = np.arange(len(at)) - np.repeat(np.cumsum(runs) - runs, runs)
    left = first[at] + LEADING_WORDS + turn * width[at]
    right = np.minimum(left + width[at], first[at] + count[at])
    fixed = sums[first[at] + count[at]] - sums[first[at]] - (sums[right] - sums[left])
    template = mix(fixed + mix((count[at] * 64 + turn).astype(np.uint64)))
    few = plain[first[at] + count[at]] - plain[first[at]] - (plain[right] - plain[left]) < MIN_FIXED_WORDS
    long = np.flatnonzero(count >= LONG_WORDS)
    template = np.concatenate([np.where(few, whole[at], template), whole[long], short_whole])
    copied = np.concatenate([few & (count[at] >= LONG_WORDS), np.ones(len(long), bool), np.zeros(len(short_first), bool)])
    at = np.concatenate([first[at], first[long], short_first])
    return row[at], line[at], template, copied


def _template_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line's templates; ``counts`` is 1 for the first line of a document that follows one."""
    for batch in slices(batches, "text"):
        row, line, template, copied = line_templates(*text_bytes(batch.column("text")))
        counts = np.zeros(len(row), np.int32)
        order = np.lexsort((template, row))
        t, r = template[order], row[order]
        counts[order[np.concatenate([[True], (t[1:] != t[:-1]) | (r[1:] != r[:-1])])[:len(order)]]] = 1
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(row)), batch.column("mark").take(pa.array(row)),
             pa.array(line.astype(np.int32)), pa.array(template.view(np.int64)), pa.array(counts), pa.array(copied)],
            ["id", "mark", "line", "template", "counts", "copied"])


def _without_lines(texts: pa.Array, gone: pa.Array) -> pa.Array:
    """The texts without the lines of the given numbers; NULL where nothing is to go."""
    shorter = []
    for text, numbers in zip(texts, gone, strict=True):
        text, numbers = text.as_py(), set(numbers.as_py() or ())
        shorter.append(None if text is None else "\n".join(line for n, line in enumerate(text.split("\n")) if n not in numbers))
    return pa.array(shorter, pa.string())


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Remove lines whose template is in at least ``min_documents`` documents, but for the first document's.

    Lines of at least ``LONG_WORDS`` words that are alike in every word are removed from the second document on.

    Returns ``docs`` with the shortened text and a last column ``lines_dropped``. The first document is
    the one with the smallest id; NULL ids come last. Lines are split at line feeds. Lines under
    five words must be alike in every word, and those without a letter always stay. NULL and empty texts stay as they are. Rows with the same id and text are
    treated alike. All other columns pass through.
    """
    mark = F.xxhash64(text_col)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), mark.alias("mark"), F.col(text_col).alias("text"))
    lines = staged(rows.where("text IS NOT NULL").mapInArrow(
        _template_rows, "id long, mark long, line int, template long, counts int, copied boolean"), "line-templates")
    place = F.struct(F.coalesce("id", F.lit((1 << 63) - 1)).alias("id"), "mark")
    common = lines.groupBy("template").agg(F.sum("counts").alias("documents"), F.min(place).alias("first"), F.max("copied").alias("copied")).where(
        (F.col("documents") >= min_documents) | (F.col("copied") & (F.col("documents") >= 2)))
    common = staged(common.select("template", "first"), "common-templates")
    gone = (lines.join(common, "template").where(place != F.col("first"))
            .groupBy(F.col("id").alias("_gone_id"), F.col("mark").alias("_gone_mark"))
            .agg(F.collect_set("line").alias("_gone")))
    joined = docs.join(gone, docs[id_col].cast("long").eqNullSafe(gone["_gone_id"])
                       & (F.xxhash64(docs[text_col]) == gone["_gone_mark"]), "left")
    hit = gone["_gone"].isNotNull()
    shorter = F.arrow_udf(_without_lines, "string")(F.when(hit, docs[text_col]), gone["_gone"])
    return joined.select(
        *[F.when(hit, shorter).otherwise(docs[c]).alias(c) if c == text_col else docs[c]
          for c in docs.columns if c != "lines_dropped"],
        F.coalesce(F.size(gone["_gone"]), F.lit(0)).alias("lines_dropped"))


def documents_without_recurring_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the lines that recur in earlier ones."""
    return drop_recurring_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines, and with them the documents that had nothing else.

    NULL, empty and blank texts stay. Repeated rows stay or go together. ``n_chars`` follows the text where the table has it.
    """
    shorter = drop_recurring_lines(docs)
    if "n_chars" in docs.columns:
        shorter = shorter.withColumn("n_chars", F.when(F.col("lines_dropped") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return shorter.where((F.col("lines_dropped") == 0) | F.col("text").rlike(r"\S")).select(*docs.columns)
