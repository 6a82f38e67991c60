"""Subword encoding with merge-dropout, and its exact decoding, for SentencePiece BPE models.

Merges are taken from an agenda, best score first. Each candidate may be skipped, as a hash of the
seed, the document and the word's place in it decides. So every occurrence of a word is segmented anew,
always in the same way for a seed, and every segmentation decodes to the original text.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.storage import read_table
from tradelake.llm.words import BLOCK_BYTES, mix, slices

DROPOUT = 0.1
SEED = 1
MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
LITERAL = 0x110000
"""Takes the place of a U+2581 of the text among its characters; no piece holds it."""
UNKNOWN, INSIDE = -1, -2
SHORT_WORD = 64
PAIR_BITS = 18
_MASK = (1 << 64) - 1


class SubwordCodec:
    """Encodes to and decodes from the piece ids of a SentencePiece BPE model with byte fallback."""

    def __init__(self, model_file: str, dropout: float = DROPOUT, seed: int = SEED):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        self.dropout, self.seed = dropout, seed
        self.pieces: dict[str, tuple[float, int]] = {}
        self.bytes = [0] * 256
        self.surface: list[bytes] = []
        for n in range(model.get_piece_size()):
            piece = model.id_to_piece(n)
            if model.is_byte(n):
                self.bytes[int(piece[3:5], 16)] = n
                self.surface.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(n) or model.is_unknown(n) or model.is_unused(n):
                self.surface.append(b"")
            else:
                self.pieces[piece] = (-model.get_score(n), n)
                self.surface.append(piece.replace(SPACE, " ").encode())
        if not any(self.bytes):
            raise ValueError("the model needs byte pieces, or rare characters could not be decoded")
        # No piece reaches from a word into the next, so words can be encoded side by side.
        self.by_words = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.pieces)
        self._byte_ids = np.array(self.bytes, np.int32)
        self._index_pairs()

    def _index_pairs(self) -> None:
        """Sorted tables of all single characters, and of all pairs of pieces that join into a piece."""
        number = {piece: n for piece, (_, n) in self.pieces.items()}
        single = sorted((ord(piece), n) for piece, n in number.items() if len(piece) == 1)
        self._chars, self._char_ids = (np.array(x, np.int64) for x in zip(*single, strict=True))
        joins = sorted((number[piece[:k]] << 32 | number[piece[k:]], n) for piece, n in number.items()
                       for k in range(1, len(piece)) if piece[:k] in number and piece[k:] in number)
        pairs, joined = (np.array(x, np.int64) for x in zip(*joins, strict=True))
        # A hash table with one pair in each slot; pairs that find theirs taken are looked up among the rest.
        slots = self._slot(pairs)
        self._pairs, self._joined = np.full(1 << PAIR_BITS, -1), np.zeros(1 << PAIR_BITS, np.int32)
        self._pairs[slots], self._joined[slots] = pairs, joined
        rest = self._pairs[slots] != pairs
        self._shared = np.zeros(1 << PAIR_BITS, bool)
        self._shared[slots[rest]] = True
        self._rest, self._rest_joined = np.append(pairs[rest], np.iinfo(np.int64).max), np.append(joined[rest], 0)
        scores = np.full(len(self.surface), np.inf)
        for score, n in self.pieces.values():
            scores[n] = score
        self._rank = np.unique(scores, return_inverse=True)[1].astype(np.int64)
        self.by_words &= {c for piece in number for c in piece} <= number.keys()

    @staticmethod
    def _slot(pairs: np.ndarray) -> np.ndarray:
        return ((pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - PAIR_BITS)).view(np.int64)

    def _join(self, pairs: np.ndarray) -> np.ndarray:
        """The piece that each pair of pieces joins into, or -1."""
        slots = self._slot(pairs)
        hit = self._pairs[slots] == pairs
        found = np.where(hit, self._joined[slots], -1)
        others = np.flatnonzero(~hit & self._shared[slots])
        at = np.searchsorted(self._rest, pairs[others])
        found[others] = np.where(self._rest[at] == pairs[others], self._rest_joined[at], -1)
        return found

    def encode(self, text: str, document: int = 0) -> list[int]:
        """Piece ids of a text, as the model itself gives them if there is no dropout.

        A literal U+2581 in the text, which stands for a space inside pieces, is written as bytes.
        """
        return self.encode_many([text], [document])[0].tolist()

    def encode_many(self, texts: list[str], documents: list[int]) -> list[np.ndarray]:
        """As ``encode``, for many texts at once and in arrays; ``documents`` tells equal texts apart."""
        spaced = [f" {text}" if text else "" for text in texts]
        chars = np.frombuffer("".join(spaced).encode("utf-32-le"), np.uint32).astype(np.int64)
        chars[chars == ord(SPACE)] = LITERAL
        chars[chars == ord(" ")] = ord(SPACE)
        ends = np.cumsum([len(text) for text in spaced])
        first = np.zeros(len(chars) + 1, bool)
        first[ends - [len(text) for text in spaced]] = True
        starts = np.flatnonzero(first[:-1] | ((chars == ord(SPACE)) & (np.roll(chars, 1) != ord(SPACE)))
                                if self.by_words else first[:-1])
        text = np.searchsorted(ends, starts, side="right")
        place = np.arange(len(starts)) - np.searchsorted(text, text)
        keys = np.array([(d ^ self.seed * 0x9E3779B97F4A7C15) & _MASK for d in documents], np.uint64)
        pieces = self._merged(chars, starts, mix(mix(keys)[text] + mix(place.astype(np.uint64) + np.uint64(1))))

        at = np.flatnonzero(pieces >= UNKNOWN)
        pieces = pieces[at]
        unknown = np.flatnonzero(pieces == UNKNOWN)
        codes = np.where(chars[at[unknown]] == LITERAL, ord(SPACE), chars[at[unknown]])
        sizes = np.ones(len(at), np.int64)
        sizes[unknown] = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        ids = np.repeat(pieces, sizes).astype(np.int32)
        ids[ids == UNKNOWN] = self._byte_ids[np.frombuffer("".join(map(chr, codes.tolist())).encode(), np.uint8)]
        bounds = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(at, np.concatenate([[0], ends]))]
        return [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]

    def _skips(self, chance: np.ndarray, turn: np.ndarray | int) -> np.ndarray:
        """Whether the merges of these words' hashes are skipped at a turn."""
        turns = mix(np.atleast_1d(np.asarray(turn, np.uint64)) + np.uint64(1))
        return mix(chance + turns) < np.uint64(self.dropout * 2.0 ** 64)

    def _merged(self, chars: np.ndarray, starts: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """The piece that begins at each character, ``UNKNOWN`` for characters without one, and ``INSIDE`` within pieces.

        Each turn tries the best candidate of every word, as an agenda of each word alone would. Long words have their own agenda.
        """
        out = np.full(len(chars), INSIDE, np.int64)
        slot = np.minimum(np.searchsorted(self._chars, chars), len(self._chars) - 1)
        piece = np.where(self._chars[slot] == chars, self._char_ids[slot], UNKNOWN)
        sizes = np.diff(np.append(starts, len(chars)))
        long = (sizes > SHORT_WORD) | (not self.by_words)
        for n in np.flatnonzero(long).tolist():
            self._merge_long(chars[starts[n]:starts[n] + sizes[n]], chance[n], out[starts[n]:starts[n] + sizes[n]])
        at = np.flatnonzero(np.repeat(~long, sizes))
        word = np.repeat(np.arange(len(starts), dtype=np.int32), sizes)[at]
        piece = piece[at]
        never = np.iinfo(np.int64).max

        def candidates(n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """The piece that the symbols at and after each place join into, and its place in the agenda."""
            after = np.minimum(n + 1, len(piece) - 1)
            into = self._join(piece[n] << 32 | piece[after])
            return into, np.where((into >= 0) & (after > n) & (word[n] == word[after]), self._rank[into] << 32 | at[n], never)

        (joined, order), turn = candidates(np.arange(len(piece))), 0
        while len(piece):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.minimum.reduceat(order, first)
            ready = best == never
            stays = np.repeat(~ready, np.diff(first, append=len(word)))
            done = np.flatnonzero(~stays)
            out[at[done]] = piece[done]
            merged = np.searchsorted(at, best[~ready] & 0xFFFFFFFF)
            if self.dropout:
                skipped = self._skips(chance[word[merged]], turn)
                order[merged[skipped]] = never
                merged = merged[~skipped]
            turn += 1
            piece[merged] = joined[merged]
            stays[merged + 1] = False
            rest = np.flatnonzero(stays)
            now = np.searchsorted(rest, merged)
            piece, word, at, joined, order = (x.take(rest) for x in (piece, word, at, joined, order))
            touched = np.concatenate([now, now[now > 0] - 1])
            if len(touched):
                joined[touched], order[touched] = candidates(touched)
        return out

    def _merge_long(self, chars: np.ndarray, chance: np.uint64, out: np.ndarray) -> None:
        """As ``_merged`` for a single word, with a heap as its agenda."""
        word, pieces = "".join(map(chr, np.minimum(chars, LITERAL - 1).tolist())), self.pieces
        skips = self._skips(chance, np.arange(3 * len(word))).tolist() if self.dropout else [False] * (3 * len(word))
        end = list(range(1, len(word) + 1))  # where the symbol that starts here ends; 0 once merged away
        start = [-1, *range(len(word))]  # where the symbol that ends here starts
        agenda, tried = [], 0
        for left in range(len(word) - 1):
            if entry := pieces.get(word[left:left + 2]):
                agenda.append((entry[0], left, left + 1, left + 2))
        heapify(agenda)
        while agenda:
            _, left, middle, right = heappop(agenda)
            if end[left] != middle or middle >= len(word) or end[middle] != right:
                continue
            tried += 1
            if skips[tried - 1]:
                continue
            end[left], end[middle], start[right] = right, 0, left
            if left and (entry := pieces.get(word[start[left]:right])):
                heappush(agenda, (entry[0], start[left], left, right))
            if right < len(word) and (entry := pieces.get(word[left:end[right]])):
                heappush(agenda, (entry[0], left, right, end[right]))
        at = 0
        while at < len(word):
            entry = pieces.get(word[at:end[at]])
            out[at] = entry[1] if entry else UNKNOWN
            at = end[at]

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.surface.__getitem__, ids))[1:].decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _codec(model_name: str, dropout: float, seed: int) -> SubwordCodec:
    """One codec per Python process; the model file is one that Spark sent to every executor."""
    return SubwordCodec(SparkFiles.get(model_name), dropout, seed)


def _ship(spark: SparkSession, model_file: str | None) -> str:
    """Send the model file to all executors and return its name there."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_texts(docs: DataFrame, model_file: str | None = None, dropout: float = DROPOUT, seed: int = SEED,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``token_ids``, ``n_tokens`` and ``decodes`` (whether decoding gives the text back).

    ``model_file`` defaults to the model in the folder that TOKENIZER_DIR names. NULL text has NULL
    ids and no tokens; empty text has an empty list. Repeated rows are encoded alike. Other columns are ignored.
    """
    name = _ship(docs.sparkSession, model_file)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name, dropout, seed)
        for batch in slices(batches, "text", BLOCK_BYTES // 4):
            sizes, same = [], []
            texts = batch.column("text").to_pylist()
            ids = codec.encode_many([text or "" for text in texts],
                                      [zlib.crc32(str(key).encode()) for key in batch.column("id").to_pylist()])
            for text, found in zip(texts, ids, strict=True):
                sizes.append(len(found))
                same.append(codec.decode(found.tolist()) == (text or ""))
            missing = batch.column("text").is_null().to_numpy(False)
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), mask=np.append(missing, False))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids))),
                 pa.array(sizes, pa.int64()), pa.array(same)], ["id", "token_ids", "n_tokens", "decodes"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        encoded, "id long, token_ids array<int>, n_tokens long, decodes boolean").withColumnRenamed("id", id_col)


def decode_texts(tokens: DataFrame, model_file: str | None = None, ids_col: str = "token_ids") -> DataFrame:
    """Add the column ``decoded`` with the text of each list of piece ids; NULL stays NULL."""
    name = _ship(tokens.sparkSession, model_file)

    @F.pandas_udf("string")
    def decoded(column):
        import pandas as pd

        codec = _codec(name, 0.0, 0)
        return pd.Series([None if ids is None else codec.decode(ids.tolist()) for ids in column], dtype=object)

    return tokens.withColumn("decoded", decoded(F.col(ids_col)))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece ids of all documents, with merge-dropout."""
    return encode_texts(read_table(spark, sf_dir, "documents"))


def encode_corpus(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of the documents that a pipeline has kept."""
    return encode_texts(docs)
