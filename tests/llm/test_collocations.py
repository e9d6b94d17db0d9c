"""Phrase collocations against a brute-force count."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from starloom.llm import collocations

SCHEMA = "doc_id long, text string, lang string, n string, phrase string, rank int"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_force(rows, longest, least, keep):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i:i + size])] += 1
    found = []
    for lang, f in counts.items():
        n, kept = totals[lang], {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {q[i:j] for q, a in kept.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                   if j - i < len(q) and a >= f[q[i:j]]}
        scored = []
        for p, a in kept.items():
            score, _, l, r = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if p not in covered:
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:keep], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(found)


def made_up_rows():
    draw = random.Random(3)
    words = ["a", "B", "b", "é", "É", "the", "of", "x\x00y", "日本", "new", "york", "City", "\x85", "'s"]
    rows = [(None, "en"), ("", None), (" \t ", "en"), (".,;", "de"), ("a", "fr"), ("new york city " * 300, "en")]
    for _ in range(400):
        text = "".join(draw.choice(words) + draw.choice(["  ", " ", " ", "\t", ". ", "\n", ","]) for _ in range(draw.randint(0, 40)))
        rows.append((text + "new york city" * draw.randint(0, 1), draw.choice(["en", "en", "de", None, "a\tb"])))
    return rows + rows[:50]


@pytest.mark.parametrize("ranked", [4, 1 << 17])
def test_phrases_match_brute_force(spark, ranked):
    rows = made_up_rows()
    docs = spark.createDataFrame([(1, text, lang, "x", "y", 0) for text, lang in rows], SCHEMA).repartition(3)
    found = collocations.collocations(docs, longest=5, least=6, keep=40, ranked=ranked)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 5, 6, 40)


def test_tiles_and_coordinates_give_the_same_counts():
    draw = np.random.default_rng(1)
    left, right = (np.minimum(draw.geometric(0.1, 5000), 40) for _ in range(2))
    counts = Counter(zip(left.tolist(), right.tolist()))
    for side in (1, 4, 8, 64, 1024):
        a, b, n = collocations.count_ranked(left, right, side)
        assert dict(zip(zip(a.tolist(), b.tolist()), n.tolist())) == counts and len(a) == len(counts)


def test_table_without_rows(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
