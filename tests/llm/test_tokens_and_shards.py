"""Round trips of subword ids, token files and shards."""

import os

import numpy as np
from sentencepiece import SentencePieceProcessor

from tradelake.llm import subwords
from tradelake.llm.sharding import shard_documents
from tradelake.llm.subwords import MODEL_FILE, SubwordCodec, decode_texts, encode_texts
from tradelake.llm.token_counts import count_tokens
from tradelake.session import new_work_dir

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
TEXTS = ["Hello  world", " leading", "tab\tline\r\n\x00", "naïve ﬁ \U0001F600 日本", "a" * 300, "▁ literal", "", " ", "<s> </s>"]


def test_without_dropout_the_ids_are_the_models_own():
    model, codec = SentencePieceProcessor(model_file=MODEL), SubwordCodec(MODEL, dropout=0)
    for text in TEXTS:
        if "▁" not in text:
            assert codec.encode(text) == model.encode(text)


def test_every_segmentation_decodes_to_the_text():
    found = set()
    for seed in range(20):
        codec = SubwordCodec(MODEL, dropout=0.3, seed=seed)
        together = codec.encode_many(TEXTS, [0] * len(TEXTS))
        for text, ids in zip(TEXTS, together, strict=True):
            assert codec.decode(codec.encode(text)) == text
            assert codec.encode(text) == ids.tolist()
        found.add(tuple(codec.encode("international understanding")))
    assert len(found) > 5


def test_each_occurrence_of_a_word_is_segmented_anew():
    codec = SubwordCodec(MODEL, dropout=0.1)
    text = " ".join(["understanding"] * 2000)
    ids = codec.encode(text, 1)
    assert ids == SubwordCodec(MODEL, dropout=0.1).encode(text, 1) != codec.encode(text, 2)
    words = codec.decode(ids).split()
    assert words == ["understanding"] * 2000
    plain = SubwordCodec(MODEL, dropout=0).encode("understanding")
    rng = np.random.default_rng(1)
    alone = [SubwordCodec.encode(codec, "understanding", int(n)) for n in rng.integers(1 << 32, size=2000)]
    expected = np.mean([ids == plain for ids in alone])
    found, word = [], []
    for n in ids:
        if codec.surface[n].startswith(b" ") and word:
            found.append(tuple(word))
            word = []
        word.append(n)
    assert len(set(found)) > 20
    assert abs(found.count(tuple(plain)) / 2000 - expected) < 0.05


def test_words_with_an_agenda_of_their_own_are_segmented_alike(monkeypatch):
    codec = SubwordCodec(MODEL, dropout=0.2)
    texts = [*TEXTS, "international understanding of naïve a 日本 words"]
    together = [ids.tolist() for ids in codec.encode_many(texts, range(len(texts)))]
    monkeypatch.setattr(subwords, "SHORT_WORD", 0)
    assert [ids.tolist() for ids in codec.encode_many(texts, range(len(texts)))] == together


def test_a_merge_is_skipped_as_often_as_asked():
    """A word of two characters has a single merge, so the share of unmerged ones is the dropout itself."""
    codec = SubwordCodec(MODEL, dropout=0.25)
    merged = SubwordCodec(MODEL, dropout=0).encode("a")
    ids = codec.encode(" ".join(["a"] * 20_000))
    assert len(merged) == 1
    assert abs((len(ids) - 20_000) / 20_000 - 0.25) < 0.02


def test_encoding_of_odd_rows(spark, odd_documents):
    got = decode_texts(encode_texts(odd_documents)).collect()
    assert all(r.decodes for r in got)
    assert sorted(str(r.decoded) for r in got) == sorted(str(r.text) for r in odd_documents.collect())
    assert encode_texts(odd_documents.limit(0)).count() == 0


def test_token_counts_for_any_block_size(spark):
    documents = [[5, 6, 7], [], [9] * 10, [8], [], [4, 4]]
    tokens = np.array([t for d in documents for t in [*d, 2]][:-1], "<u2")  # the last document is not closed
    path = new_work_dir(spark, "tokens")
    (spark.createDataFrame([(bytearray(tokens[:-1].tobytes()),)], "ids binary").selectExpr("CAST(ids AS STRING)")
     .write.option("lineSep", "\x04\x00").text(path))  # ends the file with token 4
    for block in (1, 2, 3, 7, 1000):
        got = count_tokens(spark, path, 2, block_tokens=block).orderBy("document").collect()
        assert [r.n_tokens for r in got] == [len(d) for d in documents]
        assert [r.document for r in got] == list(range(len(documents)))


def test_token_files_over_two_gigabytes(spark, tmp_path):
    separators = [5, 700_000_000, 1_100_000_000]
    with open(tmp_path / "large tokens.bin", "wb") as file:  # the zeros in between take no space
        for at in separators:
            file.seek(2 * at)
            file.write(b"\x02\x00")
    got = count_tokens(spark, str(tmp_path), 2).orderBy("document").collect()
    assert [r.n_tokens for r in got] == [5, 700_000_000 - 6, 400_000_000 - 1]


def test_shards_are_gapless_and_grow_into_the_new_one(spark, odd_documents):
    docs = spark.range(3000).selectExpr("id AS doc_id", "CAST(id AS STRING) AS text")
    rows = shard_documents(docs, weights=(1, 1, 2, 0)).collect()
    sizes = [sum(r.shard == n for r in rows) for n in range(4)]
    assert sizes[3] == 0 and abs(sizes[2] - 1500) < 150
    assert all(r.grown_shard in (r.shard, 4) for r in rows)
    for n in range(3):
        assert sorted(r.slot for r in rows if r.shard == n) == list(range(sizes[n]))
    odd = shard_documents(odd_documents).collect()
    assert len({(r.shard, r.slot) for r in odd}) == len(odd) == odd_documents.count()
    assert {(r.size, r.text_crc32) for r in odd if r.doc_id in (1, 2)} == {(1, 0)}
