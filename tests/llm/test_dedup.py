"""Passage removal, similarity groups, embeddings and decontamination against brute force on built rows."""

import random

import numpy as np
import pytest

from starloom.llm import contamination, embeddings, jaccard, passages

SCHEMA = "doc_id long, text string, low string, key int"


def made_up_docs(seed, count=160, vocabulary=40):
    """Random word sequences that copy parts of one another, with null, empty and repeated texts."""
    draw = random.Random(seed)
    names = [f"W{i}é" if i % 7 == 0 else f"w{i}" for i in range(vocabulary)]
    texts = [None, "", " \n ", "one", "one", None]
    while len(texts) < count:
        words = [draw.choice(names) for _ in range(draw.choice([3, 6, 12, 20, 60, 150]))]
        if len(texts) > 20 and draw.random() < 0.6:
            words = (draw.choice(texts) or "").split() or words
            for _ in range(draw.choice([0, 0, 1, 2, 6])):
                words[draw.randrange(len(words))] = draw.choice(names)
            words = words[draw.choice([0, 0, 1, 9]):] + draw.choice([[], [], ["tail"] * 3])
        texts.append(draw.choice([" ", "\n", "  "]).join(words))
    return list(enumerate(texts))


def frame(spark, docs):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in docs], SCHEMA).repartition(3)


@pytest.mark.parametrize("window", [9, 13, 50])
def test_repeated_passages(spark, space_words, window):
    docs = made_up_docs(window)
    first, expected = {}, {}
    for i, text in docs:
        words, gone = space_words(text), set()
        for k in range(len(words) - window + 1):
            if first.setdefault(tuple(words[k:k + window]), i) < i:
                gone.update(range(k, k + window))
        expected[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    rows = passages.remove_repeats(frame(spark, docs), window).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.words) for r in rows} == expected
    assert all((r.text or "").split() == r.words.split() for r in rows)
    assert any(n for _, n, _ in expected.values())


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80), (1, 80)])
def test_similar_documents(spark, space_words, words, percent):
    docs = made_up_docs(words)
    sets, group = {}, {}
    for i, text in docs:
        found = space_words((text or "").lower())
        sets[i] = {tuple(found[k:k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()
        group[i] = i
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = sorted((group[i], group[j]), reverse=True)
                group = {k: new if g == old else g for k, g in group.items()}
    # The made-up words differ in ASCII case only, which is folded.
    rows = jaccard.similar_documents(frame(spark, docs), words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), group[i]) for i in sets}


def test_outlines_never_understate_common_shingles():
    draw = np.random.default_rng(5)
    for size in (1, 3, 40, 700, 5000):
        whole = np.unique(draw.integers(0, 1 << 64, 2 * size, np.uint64, endpoint=False))
        for start in (0, size // 10, size):
            one, two = whole[:size], whole[start:start + size + size // 7]
            found, total = jaccard._most_common(*(memoryview(jaccard._outline(s)) for s in (one, two)))
            assert total == len(one) + len(two)
            assert len(np.intersect1d(one, two)) <= found <= min(len(one), len(two))
            assert start < size or size < 40 or 100 * found < 80 * (total - found)


def test_contamination(spark, plain_words):
    docs = made_up_docs(3)
    items = [(1, docs[30][1]), (2, docs[40][1]), (2, docs[40][1]), (3, "one"), (4, None), (5, "--"), (None, "tail tail")]
    phrases = {}
    for item, text in items:
        found = plain_words(text)
        for k in range(max(1, len(found) - 12)) if found else ():
            phrases.setdefault(tuple(found[k:k + 13]), set()).add("" if item is None else str(item))
    expected = {}
    for i, text in docs:
        words, hit, named = plain_words(text), set(), set()
        for phrase, owners in phrases.items():
            for k in range(len(words) - len(phrase) + 1):
                if tuple(words[k:k + len(phrase)]) == phrase:
                    hit.update(range(k, k + len(phrase)))
                    named |= owners
        expected[i] = (len(words), len(hit), sorted(named), bool(hit) and 20 * len(hit) >= len(words))
    table = spark.createDataFrame(items, "item_id long, text string")
    rows = contamination.contamination(frame(spark, docs), table).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in rows} == expected


def test_postings_of_several_terms_are_intersected(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (2, "a x c d"), (3, "d c b a"), (None, "x a b c d")], "doc_id long, text string")
    items = spark.createDataFrame([("i", "a b c d"), ("j", "x")], "item_id string, text string")
    phrases = contamination.benchmark_phrases(items)
    index = contamination.build_index(docs, phrases.selectExpr("explode(words) as term").distinct())
    found = contamination.phrase_matches(docs, index, phrases).collect()
    # Document 3 has every term, but nowhere in place, so its text is never looked at.
    assert {r.doc_id: sorted((m.start, m.length, m.item_id) for m in r.matches) for r in found} == {
        1: [(0, 4, "i")], 2: [(1, 1, "j")], None: [(0, 1, "j"), (1, 4, "i")]}


@pytest.mark.parametrize("within", [4, 13])
def test_proximity_matches(spark, plain_words, within):
    docs = [*made_up_docs(7), (None, "tail W0é w1 w2")]
    shuffled = plain_words(docs[40][1])[:9]
    random.Random(1).shuffle(shuffled)
    items = [("a", docs[30][1]), ("b", b" ".join(shuffled).decode()), ("c", "w2 w1"), ("d", "w3 unseen"), ("e", None)]
    texts = {i: plain_words(text) for i, text in docs}
    expected = {i: set() for i in texts}
    for item, text in items:
        found = plain_words(text)
        for k in range(max(1, len(found) - 12)) if found else ():
            phrase = found[k:k + 13]
            rarest = min(phrase, key=lambda w: (sum(words.count(w) for words in texts.values()), w))
            for i, words in texts.items():
                if any(w == rarest and set(phrase) <= set(words[max(0, at - within):at + within + 1])
                       for at, w in enumerate(words)):
                    expected[i].add(item)
    table = spark.createDataFrame(items, "item_id string, text string")
    rows = contamination.contamination(frame(spark, docs), table, within=within).collect()
    assert {r.doc_id: r.near_item_ids for r in rows} == {i: sorted(named) for i, named in expected.items()}
    assert set().union(*expected.values()) >= {"b", "c"}


@pytest.mark.parametrize("in_task", [50_000, 120])  # the trees grow within tasks, or over the cluster first
def test_near_duplicate_embeddings(spark, in_task):
    draw = np.random.default_rng(1)
    centres = draw.standard_normal((300, 16))
    rows = [(i, i % 3, (centres[i % 300] + 0.04 * draw.standard_normal(16)).tolist()) for i in range(900)]
    rows += [(900, 0, rows[0][2]), (901, None, rows[0][2]), (902, 0, None), (903, 0, [0.0] * 16),
             (904, 0, [float("nan")] * 16), (905, 0, [None] * 16), (906, 0, []), (907, 0, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    found = {r.vec_id: r.n_links for r in embeddings.near_duplicates(table, leaf=50, in_task=in_task).collect()}
    unit = np.array([r[2] for r in rows[:901]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[1] for r in rows[:901]])
    close = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None, :])
    true = close.sum(axis=1) - 1
    assert all(found[i] <= true[i] for i in range(901))
    assert sum(found[i] for i in range(901)) >= 0.9 * true.sum() > 0
    assert all(found[i] == 0 for i in range(901, 908))


@pytest.mark.parametrize("job", [
    lambda docs, items: passages.remove_repeats(docs),
    lambda docs, items: jaccard.similar_documents(docs),
    lambda docs, items: contamination.contamination(docs, items),
])
def test_empty_tables(spark, job):
    docs = spark.createDataFrame([], SCHEMA)
    assert job(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
