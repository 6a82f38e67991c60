"""Alignment of two tokenizers over the same texts.

Both tokenizers cut a text into tokens whose bytes, joined, are a space and the text. Where tokens of both end at
the same byte, a group ends; all tokens of one side are linked with all of the other within it. The steps:

1. The token lists of a slice of documents are flattened. Cumulative sums of token lengths, continued from document to document,
   give each token an end that is unique in the slice, and a hash join on these ends finds the group ends.
2. Linked id pairs are counted per document, and documents per pair within a block of texts.
3. Spark sums the blocks' counts into corpus-wide ones and sends every block the counts of its own pairs.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from tradelake.llm.storage import read_table, staged
from tradelake.llm.words import slices

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
SLICE_BYTES = 1 << 20
BLOCK_BYTES = 16 << 20
PAIRS_AT_ONCE = 2_000_000
ID_BITS = 20
"""A pair is one number: the first id above these bits, the second within them."""

WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How byte-level tokenizers split a text before merging."""
SPACE_MARK = "▁"


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevel:
    """A byte-level BPE tokenizer read from its JSON file; special tokens in a text are ordinary text."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        letters = _byte_letters()
        parts = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        names = [*letters, *(a + b for a, b in parts)]
        token_bytes = [bytes(letters[c] for c in name) for name in names]
        self._encoding = Encoding("byte-level", pat_str=WORDS, special_tokens={},
                                  mergeable_ranks={token: rank for rank, token in enumerate(token_bytes)})
        self.ids = np.array([model["vocab"][name] for name in names])
        self.lengths = np.array([len(token) for token in token_bytes])
        self._bytes = token_bytes

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self._encoding.encode_to_numpy(" " + text) for text in texts]

    def joined(self, tokens: np.ndarray) -> bytes:
        return b"".join([self._bytes[t] for t in tokens.tolist()])


class Pieces:
    """A SentencePiece tokenizer, which puts a space before the text by itself."""

    def __init__(self, path: str) -> None:
        self._model = SentencePieceProcessor(model_file=path)
        names = [self._model.id_to_piece(i) for i in range(len(self._model))]
        self._bytes = [bytes([int(name[3:5], 16)]) if self._model.is_byte(i) else name.replace(SPACE_MARK, " ").encode()
                       for i, name in enumerate(names)]
        self.ids = np.arange(len(names))
        self.lengths = np.array([len(token) for token in self._bytes])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self._model.encode(texts, num_threads=1)]

    def joined(self, tokens: np.ndarray) -> bytes:
        return b"".join([self._bytes[t] for t in tokens.tolist()])


@lru_cache(maxsize=2)
def _tokenizers(first: str, second: str) -> tuple[ByteLevel, Pieces, pa.Array]:
    """Both tokenizers, and every id as decimal text before a comma, a bar and a semicolon."""
    one, two = ByteLevel(first), Pieces(second)
    top = int(max(one.ids.max(), two.ids.max())) + 1
    return one, two, pa.array([f"{i}{mark}" for mark in ",|;" for i in range(top)])


def _starts(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts)])


def _within(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each count, one run after the other."""
    return np.arange(counts.sum()) - np.repeat(_starts(counts)[:-1], counts)


def group_ends(lengths_a: np.ndarray, lengths_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the tokens on either side that end at a common byte, in order."""
    a, b = (pa.table({"end": np.cumsum(lengths), name: np.arange(len(lengths))})
            for lengths, name in ((lengths_a, "a"), (lengths_b, "b")))
    both = a.join(b, "end", join_type="inner", use_threads=False)
    return np.sort(both.column("a").to_numpy()), np.sort(both.column("b").to_numpy())


def _linked_pairs(doc: np.ndarray, a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each id pair is linked in each document: documents, pairs and numbers of links, sorted."""
    start_a, start_b, size = _starts(size_a), _starts(size_b), size_a * size_b
    total, first, parts = np.cumsum(size), 0, []
    while first < len(size):
        last = max(first + 1, int(np.searchsorted(total, (total[first - 1] if first else 0) + PAIRS_AT_ONCE, side="right")))
        if size[first] > PAIRS_AT_ONCE:
            # One endless group, such as a long run of dashes: pair its distinct ids.
            (ids_a, n_a), (ids_b, n_b) = (np.unique(side[s[first]:s[first + 1]], return_counts=True)
                                          for side, s in ((a, start_a), (b, start_b)))
            parts += [pa.table({"key": (doc[first] << 2 * ID_BITS) | (i << ID_BITS) | ids_b, "links": n * n_b})
                      for i, n in zip(ids_a, n_a, strict=True)]
        else:
            group, at = np.repeat(np.arange(first, last), size[first:last]), _within(size[first:last])
            row, column = np.divmod(at, size_b[group])
            pairs = (a[start_a[group] + row] << ID_BITS) | b[start_b[group] + column]
            parts.append(pa.table({"key": (doc[group] << 2 * ID_BITS) | pairs}).group_by("key", use_threads=False)
                         .aggregate([([], "count_all")]).rename_columns(["key", "links"]))
        first = last
    table = parts[0] if len(parts) == 1 else _summed(parts, "key", "links")
    key, links = (table.column(c).to_numpy() for c in ("key", "links"))
    order = np.argsort(key)
    key = key[order]
    return key >> 2 * ID_BITS, key & ((1 << 2 * ID_BITS) - 1), links[order]


def _summed(parts: list[pa.Table], key: str, value: str) -> pa.Table:
    return pa.concat_tables(parts).group_by(key, use_threads=False).aggregate([(value, "sum")]).rename_columns([key, value])


def _align(ids: pa.Array, texts: list[str | None], one: ByteLevel, two: Pieces, decimals: pa.Array) -> tuple[list[pa.Array], pa.Table]:
    """The columns of a slice's documents, and how many of them hold each pair."""
    n = len(texts)
    plain = [text or "" for text in texts]
    tokens = [side.encode(plain) for side in (one, two)]
    sound = [bool(text) and one.joined(a) == two.joined(b) == f" {text}".encode() for text, a, b in zip(plain, *tokens, strict=True)]
    none = np.zeros(0, np.int64)
    tokens = [[t if ok else none for t, ok in zip(side, sound, strict=True)] for side in tokens]
    count_a, count_b = (np.array([len(t) for t in side], np.int64) for side in tokens)
    flat_a, flat_b = (np.concatenate([none, *side]).astype(np.int64) for side in tokens)
    last_a, last_b = group_ends(one.lengths[flat_a], two.lengths[flat_b])
    size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    doc = np.repeat(np.arange(n), count_a)[last_a]
    a, b = one.ids[flat_a], two.ids[flat_b]

    # The decimal ids of all groups in one run of text: the tokens of a group's first side, then those of its second.
    stream = np.empty(len(a) + len(b), np.int64)
    top = len(decimals) // 3
    mark_a, mark_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    mark_a[last_a], mark_b[last_b] = top, 2 * top
    stream[np.arange(len(a)) + np.repeat(_starts(size_b)[:-1], size_a)] = a + mark_a
    stream[np.arange(len(b)) + np.repeat(np.cumsum(size_a), size_b)] = b + mark_b
    written = decimals.take(pa.array(stream))
    _, offsets, data = written.buffers()
    ends = np.frombuffer(offsets, np.int32)[_starts(count_a + count_b)] if len(stream) else np.zeros(n + 1, np.int32)
    data = memoryview(data) if len(stream) else memoryview(b"")
    digests = [hashlib.sha256(data[s:e - 1]).hexdigest() if e > s else "" for s, e in zip(ends[:-1], ends[1:], strict=True)]

    owner, pairs, links = _linked_pairs(doc, a, b, size_a, size_b) if len(doc) else (none, none, none)
    # Pairs are sorted within a document and stored as differences, which compress well.
    steps = np.diff(pairs, prepend=0)
    starts = np.searchsorted(owner, np.arange(n + 1))
    filled = starts[:-1][np.diff(starts) > 0]
    steps[filled] = pairs[filled]
    lists = [pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(c)) for c in (steps, links)]
    sums = [np.bincount(doc, w, n).astype(np.int64) for w in (np.ones(len(doc)), size_a * size_b)]
    holders = pa.table({"pair": pairs}).group_by("pair", use_threads=False).aggregate([([], "count_all")])
    return [ids, *map(pa.array, (count_a, count_b, *sums, digests)), *lists], holders.rename_columns(["pair", "documents"])


_ALIGNED = pa.schema([("block", pa.int64()), ("id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                      ("n_links", pa.int64()), ("groups_sha256", pa.string()), ("steps", pa.list_(pa.int64())),
                      ("links", pa.list_(pa.int64())), ("is_block", pa.bool_())])
_ALIGNED_COLUMNS = ("block long, id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                    "steps array<long>, links array<long>, is_block boolean")


def _aligner(first: str, second: str) -> Callable:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each document, and after each block of them one with its pairs and their numbers of documents."""
        one, two, decimals = _tokenizers(SparkFiles.get(first), SparkFiles.get(second))
        block, size, parts = TaskContext.get().partitionId() << 32, 0, []

        def closed() -> pa.RecordBatch:
            whole = _summed(parts, "pair", "documents")
            row = {"block": [block], "steps": [whole.column("pair").to_numpy()],
                   "links": [whole.column("documents").to_numpy()], "is_block": [True]}
            return pa.RecordBatch.from_arrays([pa.array(row.get(f.name, [None]), f.type) for f in _ALIGNED], schema=_ALIGNED)

        for batch in slices(batches, "text", SLICE_BYTES):
            columns, holders = _align(batch.column("id"), batch.column("text").to_pylist(), one, two, decimals)
            same = [pa.repeat(pa.scalar(value), batch.num_rows) for value in (block, False)]
            yield pa.RecordBatch.from_arrays([same[0], *columns, same[1]], schema=_ALIGNED)
            parts = [_summed([*parts, holders], "pair", "documents")]
            size += batch.column("text").nbytes
            if size >= BLOCK_BYTES:
                yield closed()
                block, size, parts = block + 1, 0, []
        if parts:
            yield closed()
    return align


def align_documents(docs: DataFrame, byte_level_file: str | None = None, piece_file: str | None = None,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token groups and linked id pairs of every document, stored for :func:`pair_counts` and :func:`alignment_report`.

    The files default to those in the folder that TOKENIZER_DIR names. NULL and empty texts, and texts that either tokenizer
    can't give back byte for byte, have no tokens. Repeated rows are documents of their own; other columns are ignored.
    """
    names = []
    for path, name in ((byte_level_file, BYTE_LEVEL_FILE), (piece_file, PIECE_FILE)):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], name)
        docs.sparkSession.sparkContext.addFile(path)
        names.append(os.path.basename(path))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return staged(rows.mapInArrow(_aligner(*names), _ALIGNED_COLUMNS), "token-alignment")


def _block_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, pairs, documents in zip(*(batch.column(c) for c in ("block", "steps", "links")), strict=True):
            yield pa.RecordBatch.from_arrays([pa.repeat(block, len(pairs)), pairs.values, documents.values], ["block", "pair", "documents"])


def _blocks(aligned: DataFrame) -> DataFrame:
    return aligned.where("is_block").select("block", "steps", "links").mapInArrow(_block_pairs, "block long, pair long, documents long")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """In how many documents each id of the first tokenizer is linked with each of the second: ``id_a``, ``id_b``, ``documents``.

    ``best`` marks an ``id_a``'s highest count, ties included. ``pair`` is the key of both ids.
    """
    counts = _blocks(aligned).groupBy("pair").agg(F.sum("documents").alias("documents")).select(
        "pair", F.shiftright("pair", ID_BITS).alias("id_a"), F.col("pair").bitwiseAND((1 << ID_BITS) - 1).alias("id_b"), "documents")
    most = counts.groupBy("id_a").agg(F.max("documents").alias("most"))
    return counts.join(most, "id_a").select("pair", "id_a", "id_b", "documents", (F.col("documents") == F.col("most")).alias("best"))


_REPORT = "id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _score(docs: pa.Table, known: pa.Table) -> pa.Table:
    """Look up the pairs of one block's documents in the corpus-wide counts."""
    known = known.sort_by("pair")
    pair, documents, best = (known.column(c).to_numpy() for c in ("pair", "documents", "best"))
    steps, links = (docs.column(c).combine_chunks() for c in ("steps", "links"))
    sizes = pc.list_value_length(steps).to_numpy()
    owner = np.repeat(np.arange(len(sizes)), sizes)
    sums, links = np.cumsum(steps.flatten().to_numpy()), links.flatten().to_numpy()
    before = np.concatenate([[0], sums])[_starts(sizes)[:-1]]
    at = np.searchsorted(pair, sums - before[owner])
    out = {"n_best": np.zeros(len(sizes), np.int64), "count_sum": np.zeros(len(sizes), np.int64)}
    if len(owner):
        filled = sizes > 0
        starts = _starts(sizes)[:-1][filled]
        out["n_best"][filled] = np.add.reduceat(links * best[at], starts)
        out["count_sum"][filled] = np.add.reduceat(links * documents[at], starts)
    columns = [part.split()[0] for part in _REPORT.split(", ")]
    return pa.table({c: out[c] if c in out else docs.column(c) for c in columns})


def alignment_report(aligned: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per document: tokens, groups and links, and how usual its links are in the whole corpus.

    ``n_best`` counts the links whose pair is the most widespread of its first id, and ``count_sum`` adds up the numbers of documents
    that hold each link's pair. ``groups_sha256`` covers the groups as ``a1,a2|b1;a3|b2,b3``; it is empty without tokens.
    """
    known = _blocks(aligned).select("block", "pair").join(pair_counts(aligned).select("pair", "documents", "best"), "pair")
    docs = aligned.where("NOT is_block").select("block", "id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "steps", "links")
    return (docs.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(_score, _REPORT)
            .withColumnRenamed("id", id_col))


def document_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Alignment of a byte-level and a SentencePiece tokenizer over all documents."""
    return alignment_report(align_documents(read_table(spark, sf_dir, "documents")))
