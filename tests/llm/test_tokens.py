"""BPE encoding and token counts against the libraries that the vocabularies belong to."""

import hashlib
import os
import random

import tiktoken
from tokenizers import Tokenizer

from starloom.llm import bpe, tokencounts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Made-up texts with odd white space, scripts and long runs.
ODD = ["", " ", "  ", "a  b", " a", "a ", "it's 42\n\n x", "\x1c\x85 　", "日本語 é12३", "😀 \r\n 'll",
       "a" * 3000, "ab" * 700, " " * 900, "x<|endoftext|>y", "<|endoftext|><|endoftext|>"]


def texts():
    draw = random.Random(5)
    letters = "aab thein 's\n\t\x85　é語12\x00 "
    return ODD + ["".join(draw.choice(letters) for _ in range(draw.randint(0, 40))) for _ in range(3000)]


def test_encoding_matches_library_and_round_trips(spark, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")
    ranks = bpe.read_ranks(open(path).readlines())
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = [*enumerate(texts()), (-1, None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, decoded string")
    found = {r.doc_id: r for r in bpe.decode(bpe.encode(docs, path), path).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        assert found[i].token_ids == library.encode_ordinary(text or "")
        assert bytes(found[i].decoded) == (text or "").encode()


def test_prefix_table_appends_and_edits(tokenizers):
    vocabulary = bpe.Vocabulary(bpe.read_ranks(open(os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")).readlines()))
    table = bpe.PrefixTable(vocabulary, b"then" * 100)
    table.append(b"ing words")
    assert table.ids() == bpe.PrefixTable(vocabulary, b"then" * 100 + b"ing words").ids()
    computed = table.replace(8, 10, b"XYZ")
    assert table.ids() == bpe.PrefixTable(vocabulary, table.data).ids()
    assert computed < len(table.data)


def test_counts_match_library(spark, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = texts()
    docs = spark.createDataFrame([*enumerate(rows), (-1, None)], "doc_id long, text string")
    found = {r.doc_id: r.n_tokens for r in tokencounts.count_tokens(docs, path).collect()}
    expected = [len(e.ids) for e in library.encode_batch(rows, add_special_tokens=False)]
    assert [found[i] for i in range(len(rows))] == expected
    assert found[-1] == 0


def test_round_trip_report(spark, sf001, tokenizers):
    found = {r.doc_id: r.decoded_sha256 for r in bpe.run_encoding_round_trip(spark, sf001, tokenizers).collect()}
    for row in spark.read.parquet(f"{sf001}/documents.parquet").collect():
        assert found[row.doc_id] == hashlib.sha256((row.text or "").encode()).hexdigest()
