"""Alignment of two tokenizers, checked against a plain version that walks through every token."""

import hashlib
import os
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tradelake.llm.token_alignment import _linked_pairs, align_documents, alignment_report, pair_counts


def _byte_level_token(name):
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return bytes(ord(c) if ord(c) < 256 else others[ord(c) - 256] for c in name)


def _expected(texts):
    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    one.encode_special_tokens = True
    two = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    rows = []
    for text in texts:
        ids_a = one.encode(f" {text}", add_special_tokens=False).ids if text else []
        ids_b = two.encode(text) if text else []
        a = [_byte_level_token(one.id_to_token(i)) for i in ids_a]
        b = [bytes([int(two.id_to_piece(i)[3:5], 16)]) if two.is_byte(i) else two.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or not b"".join(a) == b"".join(b) == f" {text}".encode():
            rows.append((0, 0, 0, Counter(), ""))
            continue
        ends = [list(accumulate(map(len, side))) for side in (a, b)]
        common = sorted(set(ends[0]) & set(ends[1]))
        groups = [([], []) for _ in common]
        for side, ids in enumerate((ids_a, ids_b)):
            for i, end in zip(ids, ends[side], strict=True):
                groups[bisect_left(common, end)][side].append(i)
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        rows.append((len(a), len(b), len(groups), Counter((i, j) for g in groups for i in g[0] for j in g[1]),
                     hashlib.sha256(written.encode()).hexdigest()))
    return rows, Counter(pair for row in rows for pair in row[3])


def test_report_equals_a_plain_version(spark, odd_documents, prose):
    """Made-up texts with special tokens' strings, unusual white space, the space mark itself and long runs of one character."""
    texts = ["<|endoftext|> and </s>", " leading", "trailing  ", "a▁b", "-" * 5000, "=-" * 900, "naïve ☃ 東京 x", "\x00\x01", "1234567 89",
             *(prose(60, i % 7) for i in range(40))]
    docs = odd_documents.unionByName(spark.createDataFrame(
        [(100 + i, t, "en", "x", 0, 0, 0) for i, t in enumerate(texts)], odd_documents.schema))
    rows = docs.select("doc_id", "text").collect()
    expected, counts = _expected([r.text for r in rows])
    most = Counter()
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    want = [(r.doc_id, a, b, groups, links.total(), sum(n for p, n in links.items() if counts[p] == most[p[0]]),
             sum(n * counts[p] for p, n in links.items()), digest) for r, (a, b, groups, links, digest) in zip(rows, expected, strict=True)]
    aligned = align_documents(docs)
    got = [tuple(r) for r in alignment_report(aligned).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert {(r.id_a, r.id_b): r.documents for r in pair_counts(aligned).collect()} == counts


def test_an_endless_group_is_paired_by_distinct_ids():
    a, b = np.array([7] * 3000 + [8] + [1]), np.array([5] * 1500 + [6] * 1500 + [2])
    docs, pairs, links = _linked_pairs(np.array([0, 1]), a, b, np.array([3001, 1]), np.array([3000, 1]))
    assert list(zip(docs, pairs >> 20, pairs & 0xFFFFF, links, strict=True)) == [
        (0, 7, 5, 4_500_000), (0, 7, 6, 4_500_000), (0, 8, 5, 1500), (0, 8, 6, 1500), (1, 1, 2, 1)]


def test_no_documents_give_no_rows(odd_documents):
    assert alignment_report(align_documents(odd_documents.limit(0))).count() == 0
