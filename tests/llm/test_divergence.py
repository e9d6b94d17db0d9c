"""Source divergence against a brute-force version, also where terms share a digest."""

import random
import re
from collections import Counter, defaultdict

import pytest

from starloom.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, digest string, n int, place int"
TERM = re.compile(r"[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def brute_force(rows, least_docs, keep):
    groups, docs_with, found = defaultdict(Counter), defaultdict(Counter), []
    for text, lang, source in rows:
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups[lang or "", source or ""].update(terms)
        docs_with[lang or ""].update(set(terms))
    for lang in docs_with:
        kept = [t for t, n in docs_with[lang].items() if n >= least_docs]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own = {source: counts for (other, source), counts in groups.items() if other == lang}
        average, by_source = shares(sum(own.values(), Counter())), {s: shares(c) for s, c in own.items()}
        for source, p in by_source.items():
            pairs = [(sum(abs(p[t] - q[t]) for t in kept), other) for other, q in by_source.items() if other != source]
            terms = [(p[t] - average[t], t) for t in kept if own[source][t] and p[t] > average[t]]
            for part, items, limit in (("pair", pairs, len(pairs)), ("term", terms, keep)):
                ordered = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:limit]
                found += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ordered, 1)]
    return sorted(found)


def made_up_rows():
    draw = random.Random(4)
    words = ["The", "the", "of", "é", "É", "日本", "x1y", "it's", "zz", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = [(None, None, None), ("", "en", "empty"), ("12 3", "de", "digits"), ("alone", "fr", "one"), ("alone", "fr", "two")]
    for _ in range(500):
        source = draw.choice(["s1", "s1", "s1", "s2", "s3", None])
        text = " ".join(draw.choice(words[:draw.randint(3, len(words))]) for _ in range(draw.randint(0, 30)))
        rows.append((text, draw.choice(["en", "en", "de", None]), source))
    return rows + rows[:20]


@pytest.mark.parametrize("digest", [divergence.term_digest, lambda term: len(term.encode())], ids=["64 bits", "shared"])
def test_comparison_matches_brute_force(spark, digest):
    rows = made_up_rows()
    docs = spark.createDataFrame([(1, *row, "x", 2, 3) for row in rows], SCHEMA).repartition(3)
    found = divergence.source_divergence(docs, least_docs=12, keep=5, digest=digest)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 12, 5)


def test_many_sources_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(divergence, "HELD_CELLS", 10)
    vectors = spark.createDataFrame([("a", [1, 5, 2]), ("a", [4, 4, 0]), ("b", [7])], "lang string, shares array<long>")
    found = {(r.lang, r.a, r.b): r.value for r in divergence.sum_differences(vectors).collect()}
    assert found == {("b", 0, 0): 0, **{("a", i, j): abs(x[i] - x[j]) + abs(y[i] - y[j])
                                        for x, y in [([1, 5, 2], [4, 4, 0])] for i in range(3) for j in range(3)}}


def test_table_without_rows(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
