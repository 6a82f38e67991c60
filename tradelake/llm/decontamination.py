"""Benchmark decontamination that also finds questions with other numbers or names.

Numbers, names and units become typed placeholders, on both sides. Windows of five template words are
joined by hash. A document holds an item if one of its passages, or all of it, has at least three quarters
of the item's windows and consistent fillings: where the item repeats a value, the passage repeats one, too. As names are known by their capitals,
windows of the words themselves, in lower case, are joined as well; all of them together find copies whose capitals changed. Items too short for such
windows are found by their whole sequence of words, with their own values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.storage import read_table, staged
from tradelake.llm.words import NOT_WORD, hash_spans, mix, slices, text_bytes, word_spans

WINDOW_WORDS = 5
MIN_COVERAGE = 0.75
MIN_LITERALS = 3
"""Windows with fewer plain words than this say too little to count."""
FILTER_BITS = 24
FILTER_SHIFTS = (0, 32)

# Units of measure that follow a number.
UNITS = (
    "mm", "cm", "m", "km", "inch", "inches", "in", "foot", "feet", "ft", "yard", "yards", "mile", "miles",
    "mg", "g", "kg", "gram", "grams", "kilogram", "kilograms", "ton", "tons", "pound", "pounds", "lb", "lbs", "ounce", "ounces",
    "ml", "l", "liter", "liters", "litre", "litres", "gallon", "gallons", "cup", "cups",
    "second", "seconds", "s", "minute", "minutes", "min", "hour", "hours", "h", "day", "days", "week", "weeks", "month", "months", "year", "years",
    "cent", "cents", "dollar", "dollars", "usd", "euro", "euros", "eur", "percent", "degree", "degrees", "kmh", "mph",
)
_SIGNS = np.zeros(256, np.uint64)
_SIGNS[list(b"+-*/=<>^%.")] = mix(np.arange(101, 111, dtype=np.uint64))
"""Signs that tell sums of the same numbers apart."""
NUMBER, NAME, UNIT = np.uint64(1), np.uint64(2), np.uint64(3)
_FACTORS = mix(np.arange(11, 11 + WINDOW_WORDS, dtype=np.uint64)) | np.uint64(1)


def _hash_words(words: tuple[str, ...]) -> np.ndarray:
    data, offsets = text_bytes(pa.array(words))
    return hash_spans(data, offsets[:-1], offsets[1:])


_UNIT_HASHES = np.sort(_hash_words(UNITS))


def _whole_numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column, where the signs within a number like 1,234.5 don't separate words."""
    data, offsets = text_bytes(column)
    digit = (data >= 48) & (data <= 57)
    inner = (data == 44) | (data == 46)
    if len(data):
        inner[0] = inner[-1] = False
        inner[1:-1] &= digit[:-2] & digit[2:]
    return np.where(inner, 255, data).astype(np.uint8), offsets


def template_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template code and value of each word of a text column, and each row's offset in them.

    A number starts with a digit. A unit is a listed word after a number. A name is capitalised but does
    not start a sentence. Every other word is its own code, in lower case.
    """
    data, offsets = _whole_numbers(column)
    digit = (data >= 48) & (data <= 57)
    starts, ends = word_spans(data, offsets, NOT_WORD)
    lower, lower_offsets = _whole_numbers(pc.utf8_lower(column))  # has the same words, if not the same bytes
    value = hash_spans(lower, *word_spans(lower, lower_offsets, NOT_WORD))
    words = np.searchsorted(starts, offsets)
    if not len(starts):
        return value, value.copy(), words
    first, second = data[starts], data[np.minimum(starts + 1, len(data) - 1)]
    upper = ((first >= 65) & (first <= 90)) | ((first == 0xC3) & (second >= 0x80) & (second <= 0x9E))
    shouted = (second >= 65) & (second <= 90) & (ends - starts > 1)
    after = np.zeros(len(starts), np.uint8)
    after[1:] = data[ends[:-1]]
    sentence = np.isin(after, [0, 10, 33, 46, 58, 63]) | (data[np.maximum(starts - 1, 0)] == 10)
    sentence[words[:-1][words[:-1] < len(starts)]] = True
    code = np.where(upper & ~shouted & ~sentence, NAME, np.maximum(value, np.uint64(16)))
    number = digit[starts]
    code = np.where(number, NUMBER, code)
    place = np.minimum(np.searchsorted(_UNIT_HASHES, value), len(_UNIT_HASHES) - 1)
    measured = (_UNIT_HASHES[place] == value) & np.concatenate([[False], number[:-1]])
    return np.where(measured, UNIT, code), value, words


def template_windows(code: np.ndarray, value: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, position, hash and first word's filling (0 for a plain word) of every window that counts."""
    count = max(0, len(code) - WINDOW_WORDS + 1)
    total, plain = np.zeros(count, np.uint64), np.zeros(count, np.int8)
    for i in range(WINDOW_WORDS):
        total += code[i:i + count] * _FACTORS[i]
        plain += code[i:i + count] > UNIT
    at = np.arange(count)
    row = np.searchsorted(words, at, side="right") - 1
    use = (at + WINDOW_WORDS <= words[np.minimum(row + 1, len(words) - 1)]) & (plain >= MIN_LITERALS)
    at, row = at[use], row[use]
    return row, at - words[row], mix(total[use]), np.where(code[at] <= UNIT, value[at], np.uint64(0))


def literal_windows(value: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, ...]:
    """As ``template_windows``, with every word as itself, so that capitals and what they say about names don't matter."""
    row, position, window, filling = template_windows(np.maximum(value, np.uint64(16)), value, words)
    return row, position, mix(window + np.uint64(1)), filling


def _window_rows(batches: Iterator[pa.RecordBatch], allowed: np.ndarray, sizes: list[int]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        code, value, words = template_words(batch.column("text"))
        found = [template_windows(code, value, words), literal_windows(value, words)]
        for size in sizes:
            row, position, sequence, _ = word_sequences(batch.column("text"), [size])
            found.append((row, position, sequence, np.zeros(len(row), np.uint64)))
        row, position, window, filling = (np.concatenate(x) for x in zip(*found, strict=True))
        for shift in FILTER_SHIFTS:
            slot = (window >> np.uint64(shift)) & np.uint64((1 << FILTER_BITS) - 1)
            hit = (allowed[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) > 0
            row, position, window, filling = row[hit], position[hit], window[hit], filling[hit]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(row)), batch.column("mark").take(pa.array(row)), pa.array(position),
             pa.array(window.view(np.int64)), pa.array(filling.view(np.int64))],
            ["id", "mark", "position", "window", "filling"])


def word_sequences(column: pa.Array, sizes: list[int] | None = None) -> tuple[np.ndarray, ...]:
    """Row, position, hash and size of every run of words of the given sizes, or of each row's words as a whole.

    Signs between two words count if one of the words starts with a digit.
    """
    data, offsets = text_bytes(pc.utf8_lower(column))
    starts, ends = word_spans(data, offsets, NOT_WORD)
    words = np.searchsorted(starts, offsets)
    value = hash_spans(data, starts, ends)
    signs = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_SIGNS[data], dtype=np.uint64)])
    digit = (data[starts] >= 48) & (data[starts] <= 57)
    signed = value.copy()
    signed[1:] += np.where(digit[1:] | digit[:-1], mix(signs[starts[1:]] - signs[ends[:-1]]), np.uint64(0))
    counts = np.diff(words)
    found = []
    for size in np.unique(counts[counts > 0]) if sizes is None else sizes:
        if sizes is None:
            row = np.flatnonzero(counts == size)
            at = words[row]
        else:
            row = np.repeat(np.arange(len(counts)), np.maximum(counts - size + 1, 0))
            at = np.flatnonzero(np.arange(len(value)) + size <= np.repeat(words[1:], counts))
        total = mix(value[at] + np.uint64(size))
        for i in range(1, size):
            total = mix(total * np.uint64(31) + signed[at + i])
        found.append((row, at - words[row], total, np.full(len(row), size)))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _item_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of each item, with the item's number of windows and the words up to the last one's end.

    Template windows and literal ones are counted apart. An item without template windows has no literal ones either but one
    row for all its words, and their number in ``exact_words``.
    """
    for batch in slices(batches, "text"):
        code, value, words = template_words(batch.column("text"))
        families = []
        for literal, (row, position, window, filling) in enumerate((template_windows(code, value, words), literal_windows(value, words))):
            windows, length = np.bincount(row, minlength=batch.num_rows), np.zeros(batch.num_rows, np.int64)
            length[row] = position + WINDOW_WORDS  # positions ascend, so the last one stays
            families.append((row, position, window, filling, windows[row], length[row], np.zeros(len(row), np.int64), np.full(len(row), literal > 0)))
        templates = np.bincount(families[0][0], minlength=batch.num_rows)
        families[1] = tuple(x[templates[families[1][0]] > 0] for x in families[1])
        short = pa.array(np.flatnonzero(templates == 0))
        whole, start, sequence, size = word_sequences(batch.column("text").take(short))
        families.append((short.to_numpy()[whole], start, sequence, np.zeros(len(whole), np.uint64), np.ones(len(whole), np.int64), size, size,
                         np.zeros(len(whole), bool)))
        row, position, window, filling, windows, length, exact, literal = (np.concatenate(x) for x in zip(*families, strict=True))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(row)), batch.column("mark").take(pa.array(row)), pa.array(position), pa.array(window.view(np.int64)),
             pa.array(filling.view(np.int64)), pa.array(windows), pa.array(length), pa.array(exact), pa.array(literal)],
            ["item", "item_mark", "item_position", "window", "item_filling", "windows", "length", "exact_words", "literal"])


def _window_filter(windows: DataFrame) -> np.ndarray:
    """A Bloom filter of the windows, always 2 MB: it is built in parallel and only spares the join rows."""
    mask = (1 << FILTER_BITS) - 1
    slots = windows.select(F.explode(F.array(
        *[F.shiftrightunsigned("window", shift).bitwiseAND(F.lit(mask)) for shift in FILTER_SHIFTS])).alias("slot"))
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    words = slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, CAST(slot & 63 AS INT)))").alias("bits"))
    for r in words.collect():
        bits[r["at"]] = np.uint64(r.bits & 0xFFFFFFFFFFFFFFFF)
    return bits


WINDOW_SCHEMA = "id long, mark long, position long, window long, filling long"
ITEM_SCHEMA = ("item long, item_mark long, item_position long, window long, item_filling long, "
               "windows long, length long, exact_words long, literal boolean")


def _marked(table: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return table.select(F.col(id_col).cast("long").alias("id"), _mark(F.col(text_col)).alias("mark"),
                        F.coalesce(text_col, F.lit("")).alias("text"))


def _mark(text: Column) -> Column:
    """Tells rows with the same or no id apart by their text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _leaks(docs: DataFrame, benchmark: DataFrame, id_col: str, item_col: str, text_col: str) -> DataFrame:
    items = staged(_marked(benchmark, item_col, text_col).distinct().mapInArrow(_item_rows, ITEM_SCHEMA), "item-windows")
    allowed = _window_filter(items)
    sizes = [r.exact_words for r in items.where("exact_words > 0").select("exact_words").distinct().collect()]
    found = _marked(docs, id_col, text_col).mapInArrow(lambda b: _window_rows(b, allowed, sizes), WINDOW_SCHEMA)
    return _consistent(found.join(items, "window"))


def _consistent(hits: DataFrame) -> DataFrame:
    """The items that a passage of a document holds, each with its best passage's figures.

    Hits of one copy start the item at about the same word. Passages are overlapping ranges of such starts, too
    short for two copies, and the whole text, for items with much text in between. If a window of the item
    is in a passage more than once, the one in line with most other hits counts.
    """
    answer = ["id", "mark", "item", "item_mark"]
    pair = [*answer, "literal"]
    lines = hits.repartition(*pair).groupBy(
        *pair, "windows", "length", (F.col("position") - F.col("item_position")).alias("start")).agg(
        F.collect_set(F.struct("item_position", "item_filling", "filling")).alias("hits"))
    half = F.greatest(F.floor(F.col("length") / 2), F.lit(1))
    near = F.floor(F.col("start") / half)
    weight = F.struct(F.size("hits").alias("hits"), (-F.col("start")).alias("first"))
    placed = (lines.select("*", weight.alias("weight"), F.explode(F.array(near - 1, near, F.lit(None))).alias("passage"))
              .select(*pair, "windows", "passage", "weight", F.inline("hits")))
    chosen = placed.groupBy(*pair, "windows", "passage", "item_position", "item_filling").agg(
        F.max_by("filling", "weight").alias("filling"))
    filled = F.when(F.col("item_filling") != 0, F.col("item_filling"))
    both = F.when(F.col("item_filling") != 0, F.struct("item_filling", "filling"))
    passages = chosen.groupBy(*pair, "windows", "passage").agg(
        (F.count("*") / F.col("windows")).alias("coverage"), F.size(F.collect_set(filled)).alias("values"),
        F.size(F.collect_set(both)).alias("pairs"),
        F.size(F.collect_set(F.when(F.col("filling") != F.col("item_filling"), filled))).alias("changed_values"))
    return (passages.where((F.col("coverage") >= F.when(F.col("literal"), 1.0).otherwise(MIN_COVERAGE)) & (F.col("pairs") * MIN_COVERAGE <= F.col("values")))
            .groupBy(*answer).agg(F.min(F.struct((-F.col("coverage")).alias("missing"), "changed_values")).alias("best"))
            .select(*answer, (-F.col("best.missing")).alias("coverage"), F.col("best.changed_values").cast("long").alias("changed_values")))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", item_col: str = "item_id",
                    text_col: str = "text") -> DataFrame:
    """Each document that holds a benchmark item, with that item.

    Columns: the document's id, the item's id, ``coverage`` (share of the item's windows found) and
    ``changed_values`` (numbers, names and units that differ). Items under five words, or with no window of three plain words, match
    only word for word, so an item of one word matches every text with that word. NULL and empty text match nothing. Repeated rows give one result. Other columns are ignored.
    """
    return _leaks(docs, benchmark, id_col, item_col, text_col).select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), "coverage", "changed_values").distinct()


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items in all documents."""
    return benchmark_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item; NULL and empty texts and repeated rows without one all stay."""
    leaks = staged(_leaks(docs, read_table(spark, sf_dir, "benchmark"), "doc_id", "item_id", "text")
                   .select("id", "mark").distinct(), "leaks")
    same = docs["doc_id"].eqNullSafe(leaks["id"]) & (_mark(docs["text"]) == leaks["mark"])
    return docs.join(leaks, same, "left_anti")
