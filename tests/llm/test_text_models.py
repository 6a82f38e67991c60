"""Language, toxicity, likelihood and benchmark leaks, on invented texts."""

import random

import numpy as np
import pyarrow as pa

from tradelake.llm import decontamination, language, masked_lm, toxicity
from tradelake.llm.words import word_hashes


def _texts(alphabet, count, seed):
    rng = random.Random(seed)
    return [" ".join("".join(rng.choices(alphabet, k=4)) for _ in range(30)) for _ in range(count)]


def test_languages_of_unseen_texts(spark):
    alphabets = {"en": "abcdeth", "de": "abcdsch", "fr": "éèlouq"}
    rows = [(t, name) for name, letters in alphabets.items() for t in _texts(letters, 40, 1)]
    model = language.train(spark.createDataFrame([*rows, (None, "en"), ("x", None)], "text string, lang string"))
    tests = [(t, name) for name, letters in alphabets.items() for t in _texts(letters, 10, 2)]
    got = language.identify(spark.createDataFrame(tests, "text string, lang string"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in got]) > 0.95


def test_languages_of_odd_rows(spark, odd_documents):
    got = language.identify(odd_documents, language.train(odd_documents)).collect()
    assert {r.lang_pred for r in got if r.doc_id in (1, 2, 3, 7)} == {"und"}
    assert all(0 <= r.lang_score <= 1 for r in got)
    assert language.train(odd_documents.limit(0)) is None
    assert {r.lang_pred for r in language.identify(odd_documents, None).collect()} == {"und"}


def test_maximal_segments_equal_their_recursive_definition():
    def slow(scores, offset=0):
        best = max(((scores[a:b].sum(), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0, 0, 0))
        if best[0] <= 0:
            return []
        _, a, b = best
        return [*slow(scores[:a], offset), (offset + a, offset + b), *slow(scores[b:], offset + b)]

    rng = np.random.default_rng(3)
    for _ in range(100):
        scores = rng.normal(-0.3, 1, 14)
        assert [s[:2] for s in toxicity.maximal_segments(scores)] == slow(scores)


def test_toxic_texts_score_higher(spark, prose, odd_documents):
    """The insults are stand-ins made up for the test."""
    def text(seed, toxic):
        return prose(50, seed) + (" grumbok zarfle grumbok vexnit" if toxic else "") + " " + prose(50, seed + 1000)

    labelled = spark.createDataFrame([(text(n, n % 4 == 0), int(n % 4 == 0)) for n in range(200)], "text string, toxic int")
    model = toxicity.train(labelled)
    docs = spark.createDataFrame([(n, text(5000 + n, n % 2)) for n in range(40)], "doc_id long, text string")
    got = toxicity.score_toxicity(docs, model).collect()
    assert np.mean([(r.score >= 0.5) == bool(r.doc_id % 2) for r in got]) > 0.95
    odd = toxicity.score_toxicity(odd_documents, model).collect()
    assert len(odd) == odd_documents.count() and all(0 <= r.score < 0.5 for r in odd)


def test_likelihood_prefers_word_order_of_the_corpus(spark, odd_documents):
    rng = random.Random(1)
    pairs = [("kora", "lin"), ("mesu", "tav"), ("pilo", "gar"), ("zuna", "wek")]
    texts = [" ".join(w for _ in range(60) for w in rng.choice(pairs)) for _ in range(300)]
    corpus = spark.createDataFrame([(t,) for t in texts], "text string")
    vocabulary = masked_lm.learn_vocabulary(corpus)
    network = masked_lm.train(corpus, vocabulary, passes=6)
    shuffled = texts[0].split()
    rng.shuffle(shuffled)
    docs = spark.createDataFrame([(0, texts[0]), (1, " ".join(shuffled))], "doc_id long, text string")
    got = {r.doc_id: r for r in masked_lm.score_documents(docs, vocabulary, network).collect()}
    assert got[0].n_words == got[1].n_words == 120
    assert got[0].log_prob > got[1].log_prob
    odd = masked_lm.score_documents(odd_documents, vocabulary, network).collect()
    assert {(r.n_words, r.log_prob, r.mean_log_prob) for r in odd if r.doc_id in (1, 2, 3)} == {(0, 0.0, None)}


def test_rows_that_repeat_are_subtracted_every_time():
    rng = np.random.default_rng(5)
    table, rows = rng.standard_normal((50, 16)).astype(np.float32), rng.integers(0, 9, (40, 4))
    values = rng.standard_normal((160, 16)).astype(np.float32)
    expected = table.copy()
    for row, value in zip(rows.ravel(), values, strict=True):
        expected[row] -= value
    masked_lm.subtract_rows(table, rows, values)
    assert np.allclose(table, expected, atol=1e-5)


def test_every_word_is_trained_on_once():
    words = np.arange(1000, dtype=np.uint64) % np.uint64(7)
    parts = [masked_lm.masked_places(words, turn, masked_lm.PASSES) for turn in range(masked_lm.PASSES)]
    assert sorted(np.concatenate(parts).tolist()) == list(range(1000))


def test_rare_words_of_one_code_keep_their_own_counts(spark):
    frequent, rare = [f"often{n}" for n in range(masked_lm.OWN_CODES)], [f"rare{n}" for n in range(1100)]
    codes = masked_lm.shared_code(word_hashes(pa.array(rare))[0]).tolist()
    first, second = next((a, b) for b in range(len(rare)) for a in range(b) if codes[a] == codes[b])
    corpus = spark.createDataFrame([(" ".join(frequent * 9 + [rare[first]] * 4 + [rare[second]]),)], "text string")
    vocabulary = masked_lm.learn_vocabulary(corpus)
    network = masked_lm.WindowNetwork.fresh(np.ones(masked_lm.CODES))
    docs = spark.createDataFrame([(n, f"often1 {rare[n]} often2") for n in (first, second)], "doc_id long, text string")
    got = {r.doc_id: r.log_prob for r in masked_lm.score_documents(docs, vocabulary, network).collect()}
    assert abs(got[first] - got[second] - np.log(4)) < 1e-4


QUESTION = "A farmer sells 12 crates of apples for 3 dollars each and 12 bags of pears, so how much money does the farmer earn?"


def test_leaks_with_other_numbers_are_found(spark, prose, odd_documents):
    changed = QUESTION.replace("12", "47").replace("3 dollars", "9 euros")
    uneven = QUESTION.replace("12 bags", "99 bags")
    texts = [QUESTION, f"{prose(30, 1)}. {changed} {prose(30, 2)}", uneven, QUESTION[:50], prose(200, 3), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(9, QUESTION), (10, None), (11, "Too short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.changed_values for r in decontamination.benchmark_leaks(docs, items).collect()}
    assert set(got) == {(0, 9), (1, 9)}
    assert got[0, 9] == 0 and got[1, 9] > 0
    assert decontamination.benchmark_leaks(odd_documents, items).count() == 0
    assert decontamination.benchmark_leaks(docs, items.limit(0)).count() == 0


def test_leaks_are_found_beside_variants_of_the_item(spark, prose):
    variants = [QUESTION.replace("12", n).replace("3 dollars", f"{n}1 euros") for n in ("47", "58")]
    uneven = QUESTION.replace("12 bags", "99 bags")
    texts = [f"{QUESTION} {variants[0]}", f"{variants[0]} {prose(40, 1)}. {variants[1]}", f"{uneven} {QUESTION}",
             f"{QUESTION} He sells 70 crates of apples for 8 dollars each and 5 bags of pears", f"{uneven} {uneven}",
             QUESTION.replace("each and", f"each {prose(90, 2)} and")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(9, QUESTION)], "item_id long, text string")
    got = {r.doc_id: r.changed_values for r in decontamination.benchmark_leaks(docs, items).collect()}
    assert set(got) == {0, 1, 2, 3, 5}
    assert got[0] == got[2] == got[3] == 0 and got[1] > 0


def test_copies_with_other_capitals_are_found(spark, prose):
    """An invented item full of names, which only its capitals show to be names."""
    item = "When Anna Berg met Carl Dorn in Elm Falls, which of Fay Gray and Hal Ives told Jan Kerr?"
    rows = [(1, f"{prose(20, 1)} {item.lower()} {prose(20, 2)}"), (2, item.upper()), (3, item), (4, prose(60, 3))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = decontamination.benchmark_leaks(docs, spark.createDataFrame([(9, item)], "item_id long, text string")).collect()
    assert sorted(r.doc_id for r in got) == [1, 2, 3]


def test_short_items_are_found_word_for_word(spark, prose):
    items = [(1, "Who wrote Hamlet?"), (2, "What is 17 + 25 * 3 - 4?"), (3, "?!"), (4, QUESTION)]
    texts = [f"{prose(20, 1)}. <b>Who wrote  Hamlet?</b> {prose(20, 2)}", "who wrote Othello?", "So, what is 17 + 25 * 3 - 4?",
             "What is 17 + 25 * 3 + 4?", "What is 17 + 26 * 3 - 4?", "Hamlet", "", "He asked who wrote", "Hamlet?", QUESTION]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = decontamination.benchmark_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.coverage) for r in got} == {(0, 1, 1), (2, 2, 1), (9, 4, 1)}


def test_labelled_sample_takes_each_text_once_and_keeps_its_bound(spark, prose, odd_documents):
    docs = spark.createDataFrame([(n, prose(20, n // 2)) for n in range(2000)], "doc_id long, text string")
    labels = spark.createDataFrame([(n, 0) for n in range(2000)], "doc_id long, toxic int")
    whole = [r.text for r in toxicity.labelled_sample(docs, labels).collect()]
    assert len(whole) == len(set(whole)) == 1000
    assert 50 < toxicity.labelled_sample(docs, labels, 100).count() < 150
    odd = toxicity.labelled_sample(odd_documents, labels).select("text").distinct().collect()
    # The empty and the missing text count as one.
    assert len(odd) == odd_documents.where("doc_id IS NOT NULL").select("text").distinct().count() - 1
