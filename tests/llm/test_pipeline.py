"""The whole corpus pipeline on built rows."""

import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def prepared(spark, tokenizers, tmp_path, monkeypatch):
    """Runs all stages on rows of (doc_id, text, lang)."""
    monkeypatch.setenv("TOKENIZER_DIR", tokenizers)

    def run(rows, benchmark=()):
        docs = [(i, text, lang, "web", len(text or "")) for i, text, lang in rows]
        spark.createDataFrame(docs, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame(list(benchmark), "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
        return corpus_pipeline.run(spark, str(tmp_path))

    return run


def made_up_text(seed, words=80):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(6)) for _ in range(words))


def test_missing_and_repeated_ids(prepared):
    text = {n: made_up_text(n) for n in range(12)}
    shared = made_up_text(99, 60)
    rows = [(1, text[1], "en"), *[(2, text[2], "en")] * 4,  # repeated rows
            (None, text[3], "en"), (None, text[4], None), *[(None, text[5], "en")] * 3,  # no ids
            (6, text[6], "en"), (6, text[7], "en"),  # one id for two texts
            (9, text[1], "en"), (None, text[1], "en"),  # copies of document 1
            (7, f"{text[8]} {shared}", "en"), (None, f"{shared} {text[9]}", "en"),  # a passage in both
            (None, text[10], "en"), (8, text[11], "en"), (10, None, "en"), (None, "12 -- 3", "en")]
    found = prepared(rows, [("b", text[10])])
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "token_ids"]
    assert Counter((r.doc_id, r.text.strip()) for r in found.collect()) == Counter(
        [(1, text[1]), (2, text[2]), (None, text[3]), (None, text[4]), (None, text[5]), (6, text[6]), (6, text[7]),
         (7, f"{text[8]} {shared}"), (None, text[9]), (8, text[11])])


def test_unlabelled_tables_are_an_error(prepared):
    with pytest.raises(ValueError, match="no language could be learned"):
        prepared([(1, "some words", None), (2, "more words", None)])


def test_tables_without_text_give_no_rows(prepared):
    assert prepared([(1, None, None), (2, "12", None)]).count() == 0
