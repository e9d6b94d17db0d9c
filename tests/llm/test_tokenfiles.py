"""Token files against the tokenizer's own library, and the access to single documents."""

import os
import random
import zlib

import numpy as np
from pyarrow import fs
from tokenizers import Tokenizer

from starloom.llm import tokenfiles
from starloom.llm.folders import new_folder, qualified

#: Made-up texts with odd white space, scripts, special strings and long runs.
ODD = ["", " ", "\n\n", "The  Cat,sat.", "it's 42\n\n x", "é́ é, ΑΣ Σ", "日本語 é12३", "😀 \r\n 'll", "€., a.b,",
       "x<|endoftext|>y <|endoftext|>", "a" * 3000, "\x00 \x85　x", "one two " * 5000]
SCHEMA = "doc_id int, text string, row string, part int, start string"


def rows():
    draw = random.Random(8)
    letters = "aab Thein 's\n\t\x85　é語12\x00., ́"
    made = ["".join(draw.choice(letters) for _ in range(draw.randint(0, 60))) for _ in range(1500)]
    found = list(enumerate(ODD + made)) + [(7, "a repeated id"), (7, "a repeated id"), (None, "no id"), (None, None), (5000, None)]
    draw.shuffle(found)
    return found


def test_files_hold_the_library_ids_in_order(spark, tokenizers, monkeypatch):
    monkeypatch.setattr(tokenfiles, "FILE_BYTES", 20_000)
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    given = rows()
    docs = spark.createDataFrame([(i, text, "x", 1, "y") for i, text in given], SCHEMA).repartition(4)
    folder = new_folder(spark, "token-test")
    files = tokenfiles.write_token_files(docs, folder, path, 2)
    assert files.count() > 2
    found = tokenfiles.read_token_files(files, folder).orderBy("start").collect()
    ids = [-1 if row.doc_id is None else row.doc_id for row in found]
    assert ids == sorted(-1 if i is None else i for i, _ in given)
    start = 0
    for row in found:
        assert row.start == start and row.n_tokens == len(row.token_ids)
        assert row.ids_crc32 == zlib.crc32(np.array(row.token_ids, "<u4").tobytes())
        start += row.n_tokens
    expected = sorted((-1 if i is None else i, library.encode(text or "", add_special_tokens=False).ids + [2]) for i, text in given)
    assert sorted((-1 if row.doc_id is None else row.doc_id, row.token_ids) for row in found) == expected

    first = files.orderBy("start").first()
    store, _ = fs.FileSystem.from_uri(folder)
    with store.open_input_file(first.path) as file:
        stored = tokenfiles.TokenFile(file, first["size"], tokenfiles._stored_dictionary(folder))
        place = first.documents - 1
        assert stored.ids(place).tolist() == found[place].token_ids


def test_table_without_rows(spark, tokenizers):
    folder = new_folder(spark, "token-test")
    files = tokenfiles.write_token_files(spark.createDataFrame([], SCHEMA), folder, os.path.join(tokenizers, "word_bpe_49k.json"), 2)
    assert files.count() == 0 and tokenfiles.read_token_files(files, folder).count() == 0


def test_paths_without_a_scheme_lie_on_the_default_file_system(spark):
    assert qualified(spark, "/some/folder") == "file:///some/folder"
    assert qualified(spark, "file:/some/folder") == "file:///some/folder"
