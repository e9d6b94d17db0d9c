"""Shards, languages, archives and licences on built rows."""

import base64
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from starloom.llm.folders import new_folder
from starloom.llm import languages, licences, sharding, warc


def test_shards_grow_into_the_new_one_only(spark):
    keys = spark.range(6000).select(
        F.col("id"), *(sharding.rendezvous_shard(F.col("id"), [1.0] * n).alias(f"of{n}") for n in (8, 9)),
        sharding.rendezvous_shard(F.col("id"), [1.0, 3.0]).alias("weighted"))
    rows = keys.collect()
    assert all(r.of9 in (r.of8, 8) for r in rows)
    assert 0.7 < sum(r.weighted for r in rows) / len(rows) < 0.8
    slots = sharding.number_slots(keys, "of8", ["id"]).groupBy("of8").agg(
        F.count("*").alias("n"), F.countDistinct("slot").alias("d"), F.min("slot").alias("l"), F.max("slot").alias("h"))
    assert all(r.n == r.d and r.l == 0 and r.h == r.n - 1 for r in slots.collect())


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = languages.fit_languages(docs.where(~languages.is_held_out(F.col("doc_id"))))
    found = languages.identify_languages(docs.where(languages.is_held_out(F.col("doc_id"))), model)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    texts = {r.lang: r.text for r in docs.where("n_chars > 2000").dropDuplicates(["lang"]).collect()}
    assert set(model.shares(texts["en"][:1500] + texts["de"][:1500])) == {"en", "de"}
    assert model.shares(None) == model.shares("12 -- 3") == model.shares("") == {}


def test_small_share_in_a_long_document(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = languages.fit_languages(docs)
    text = {lang: " ".join(r.text for r in docs.where(F.col("lang") == lang).orderBy("doc_id").limit(300).collect() if r.text)
            for lang in ("en", "de")}
    long = (text["en"] * (1 + 1_000_000 // len(text["en"])))[:1_000_000]
    shares = model.shares(long + text["de"][:15_000])
    assert list(shares)[0] == "en" and 0.01 < shares["de"] < 0.02


def test_archives_round_trip_across_splits(spark, tmp_path):
    # Made-up pages: repeated, empty and missing payloads, a missing and an unclean address.
    pages = [(i, f"http://x/{i}", f"<p>page {i % 50} é</p>" * (i % 50 + 1)) for i in range(200)]
    pages += [(200, None, None), (201, "http://x/\r\ny", ""), (202, "u", "<p>alone</p>")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = f"file://{tmp_path}/archives"
    files = warc.write_archives(table, folder)
    last = {}
    for page, _, html in pages:
        last[html or ""] = page
    for split in (700, 1 << 20):
        rows = warc.read_archives(files, folder, split).collect()
        assert len(rows) == len(pages)
        found = {r.page_id: r for r in rows}
        for page, _, html in pages:
            data, row, keeper = (html or "").encode(), found[page], last[html or ""]
            assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
            assert row.payload_bytes == len(data)
            assert (row.record_type, row.refers_to) == (("response", None) if page == keeper else ("revisit", keeper))
            assert row.payload == (data if page == keeper else None)


def test_reader_skips_false_magic():
    whole = warc.record(1, "u", b"first", None, "d") + warc.MAGIC + b"junk" + warc.record(2, "u", b"second", None, "d")
    for split in (1, 7, 100, len(whole)):
        found = [warc.parse_record(r)[0] for at in range(0, len(whole), split)
                 for r in warc.read_range(io.BytesIO(whole), at, at + split)]
        assert found == [1, 2]


@pytest.mark.parametrize("text, expected", [
    (None, []), ("", []), ("No licence here.", []),
    ("words |\nLicensed under CC BY-NC 4.0.\nmore", ["CC-BY-NC-4.0"]),
    ("# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided "
     "that the following conditions\n# are met:\n# " + licences.SENTENCES["bsd-source"] + "\n# "
     + licences.SENTENCES["bsd-binary"], ["BSD-2-Clause"]),
    ("Released under the MIT License. Text. Licensed under the Apache License, Version 2.0.", ["MIT", "Apache-2.0"]),
])
def test_licences(spark, text, expected):
    docs = spark.createDataFrame([(1, text, "x")], "doc_id long, text string, licences string")
    assert [x.licence for x in licences.scan_licences(docs).first().licences] == expected


BSD_TEXT = "\n".join(licences.SENTENCES[f"bsd-{part}"] for part in ("grant", "source", "binary"))
GNU_NOTICE = ("This {0} is free software; you can redistribute it and/or\nmodify it under the terms of the GNU {1}General "
              "Public License\nas published by the Free Software Foundation; either version {2}\nof the License, or (at "
              "your option) any later version.")


@pytest.mark.parametrize("text, expected", [
    (BSD_TEXT + "\nNeither the name of Google Inc. nor the names of its contributors may be used to endorse or promote\n"
     "products derived from this software without specific prior written permission.", ["BSD-3-Clause"]),
    ("This project is licensed under the MIT License.", ["MIT"]),
    ("License: MIT", ["MIT"]), ('"license": "Apache-2.0"', ["Apache-2.0"]), ("This project is MIT licensed.", ["MIT"]),
    ("It is not MIT licensed.", []), ("Our licence: to be decided. MIT students wrote it.", []),
    ("licensed under https://creativecommons.org/licenses/by/4.0/", ["CC-BY-4.0"]),
    ("Licensed under http://www.apache.org/licenses/LICENSE-2.0", ["Apache-2.0"]),
    ("GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n13. Use with the GNU Affero General Public License.\n"
     "you have permission to link or combine any covered work with a work licensed under version 3 of the GNU Affero "
     "General Public License into a single combined work, and to convey the resulting work.", ["GPL-3.0"]),
    (BSD_TEXT + "\n# one\n# two\n# three\n# four\nThe name of Acme may not be used to endorse or promote products derived "
     "from this software without specific prior written permission.",
     ["BSD-3-Clause"]),
    ("This project is licensed under the MIT Licence - see the LICENSE.md file for details.", ["MIT"]),
    (GNU_NOTICE.format("program", "", "2"), ["GPL-2.0-or-later"]),
    (GNU_NOTICE.format("program", "", "3"), ["GPL-3.0-or-later"]),
    (GNU_NOTICE.format("library", "Lesser ", "2.1"), ["LGPL-2.1-or-later"]),
    (GNU_NOTICE.format("program", "Affero ", "3"), ["AGPL-3.0-or-later"]),
    ("Licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
    ("// SPDX-License-Identifier: GPL-2.0+", ["GPL-2.0-or-later"]),
    ("This program and the accompanying materials\n * are made available under the terms of the Eclipse Public License "
     "v1.0\n * which accompanies this distribution", ["EPL-1.0"]),
    ("Distributed under the Boost Software License, Version 1.0.\n(See accompanying file)", ["BSL-1.0"]),
    ("Permission is granted to anyone to use this software for any purpose,\nincluding commercial applications, and to "
     "alter it and redistribute it\nfreely, subject to the following restrictions:\n\n1. The origin of this software "
     "must not be misrepresented; you must not", ["Zlib"]),
    ("To the extent possible under law, Jo Doe has waived all copyright and related or neighboring rights to this work.",
     ["CC0-1.0"]),
    ("Licensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file except in compliance "
     "with the License.", ["Apache-2.0"]),
    ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.", ["MPL-2.0"]),
    ("Released under MIT or Apache-2.0.", ["MIT", "Apache-2.0"]),
    ("Licensed under the Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
    ("It is not licensed under the MIT License. The licence is under review.", []),
])
def test_common_licences_and_notices(text, expected):
    scanner = licences.LicenceScanner(licences.SENTENCES, licences.RULES, licences.NAMES)
    assert [name for name, _ in scanner.licences(text)] == expected


def test_no_known_sentence_is_skipped_at_first_look():
    texts = [*licences.SENTENCES.values(), *licences.LEADS]
    assert [text for text in texts if not any(clue in text.lower() for clue in licences.CLUES)] == []


def test_archives_are_read_by_many_tasks(spark):
    pages = spark.createDataFrame([(i, f"http://a/{i}", f"page {i} " * 40) for i in range(300)], "page_id long, url string, html string")
    folder = new_folder(spark, "warc-test")
    files = warc.write_archives(pages, folder)
    found = warc.read_archives(files, folder, split_bytes=500).withColumn("task", F.spark_partition_id())
    assert found.select("task").distinct().count() > 50
    assert sorted(r.page_id for r in found.collect()) == list(range(300))
