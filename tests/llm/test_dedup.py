"""Deduplication, checked against brute force on small tables."""

import hashlib
import random
import re

from tradelake.llm.components import connected_components
from tradelake.llm.exact_dedup import exact_duplicates
from tradelake.llm.line_dedup import drop_recurring_lines
from tradelake.llm.near_dedup import keep_one_of_each, near_duplicates


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_groups_equal_brute_force(spark, prose):
    long = prose(9000, 3)
    texts = ["Ab", "ab", "É", "é", None, "", long, long.upper(), long + "x", long[:64], long[:64], long[:65], "ab"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(_lower(text), []).append(i)
    got = {r.doc_id: r for r in exact_duplicates(docs).collect()}
    for text, members in groups.items():
        for i in members:
            r = got[i]
            assert (r.keep_id, r.group_size, r.kept) == (max(members), len(members), i == max(members))
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_exact_keeps_one_of_repeated_rows(spark, odd_documents):
    rows = exact_duplicates(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert sum(r.kept for r in rows if r.doc_id == 4) == 1
    assert exact_duplicates(odd_documents.limit(0)).count() == 0


def _components_by_brute_force(texts):
    sets = {}
    for i, text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", _lower(text).encode())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: (len(s), find(i)) for i, s in sets.items()}


def test_near_components_equal_brute_force(spark, prose):
    """Copies with more and more edits lie on both sides of the threshold and form chains."""
    rng, texts = random.Random(5), []
    for group in range(6):
        words = prose(120, group).split()
        for edits in [0, 0, 1, 1, 2, 3, 3, 4, 4, 5, 6, 8]:
            copy = list(words)
            for at in rng.sample(range(len(copy)), edits):
                copy[at] = f"edit{rng.random()}"
            texts.append((len(texts), " ".join(copy)))
    texts += [(100, "one two"), (101, "ONE  two"), (102, "one two three"), (103, ""), (104, None), (105, " ")]
    got = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    expected = _components_by_brute_force(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_near_duplicates_of_odd_rows(spark, odd_documents):
    rows = near_duplicates(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert {r.component_id for r in rows if r.doc_id == 4} == {4}
    assert near_duplicates(odd_documents.limit(0)).count() == 0


def test_texts_that_share_an_id_join_their_groups(spark, prose):
    one, two = prose(40, 1), prose(40, 2)
    rows = [(1, one), (1, two), (2, f"{one} more"), (3, f"{two} more"), (4, prose(40, 3)), (4, prose(40, 3))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {(1, 1, True), (2, 1, False), (3, 1, False), (4, 4, True)}
    assert sorted(r.doc_id for r in keep_one_of_each(spark, docs, "").collect()) == [1, 1, 4]


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_recurring_lines_stay_in_the_first_document(spark, prose):
    common = "Order 17 was sent by mail on Monday"
    texts = [f"{prose(8, n)}\n{common.replace('17', str(n))}\nBye" for n in range(5)] + [common, prose(9, 77)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, line int")
    got = {r.doc_id: r for r in drop_recurring_lines(docs).collect()}
    assert got[0].text == texts[0] and got[6].text == texts[6]
    assert all(got[n].text == prose(8, n) and got[n].lines_dropped == 2 for n in range(1, 5))
    assert got[5].text == "" and got[5].line == 1


def test_short_lines_and_lines_without_spaces_recur_by_their_words(spark, prose):
    """Made-up page furniture: alike in every word it goes, with another number or without a letter it stays."""
    texts = [f"{prose(9, n)}\nAccept all cookies\n这个网站使用饼干来改善服务。\nPage {n}\n---" for n in range(3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in drop_recurring_lines(docs).collect()}
    assert got == {0: texts[0], 1: f"{prose(9, 1)}\nPage 1\n---", 2: f"{prose(9, 2)}\nPage 2\n---"}


def test_rows_of_figures_recur_only_if_all_figures_do(spark):
    texts = [f"{n} {n * 7} 3.5 {n + 2} 12\n| {n} | {n * 3} | 9 |\n1 2 3 4 5" for n in range(5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in drop_recurring_lines(docs).collect()}
    assert got == {n: t if n == 0 else t.removesuffix("\n1 2 3 4 5") for n, t in enumerate(texts)}


def test_long_lines_recur_from_the_second_document_on(spark, prose):
    long, short = prose(60, 1), prose(20, 2)
    texts = [f"{long}\n{short}\n{prose(9, 3)}", f"{prose(9, 4)}\n{long}\n{short}", f"{long} end\n{prose(9, 5)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in drop_recurring_lines(docs).collect()}
    assert got == {0: texts[0], 1: f"{prose(9, 4)}\n{short}", 2: texts[2]}


def test_lines_of_odd_rows(spark, odd_documents):
    got = drop_recurring_lines(odd_documents)
    assert got.columns == [*odd_documents.columns, "lines_dropped"]
    assert got.count() == odd_documents.count()
    assert {r.text for r in got.where("doc_id IN (1, 2)").collect()} == {"", None}
    assert drop_recurring_lines(odd_documents.limit(0)).count() == 0
