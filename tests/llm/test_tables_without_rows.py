"""Every report of the text operators keeps its columns when its table holds no rows."""

import pytest

from starloom.llm import bpe, embeddings, languages, licences, sharding, tokencounts, warc


@pytest.fixture(scope="module")
def empty_tables(spark, sf001, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in ("documents", "pages", "embeddings"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("report,first", [
    (bpe.run_encoding_round_trip, "doc_id"), (sharding.run_document_shards, "doc_id"),
    (languages.run_document_languages, "doc_id"), (warc.run_page_archives, "page_id"),
    (embeddings.run_near_duplicate_embeddings, "vec_id"), (tokencounts.run_token_counts, "doc_id"),
    (licences.run_document_licences, "doc_id")])
def test_no_rows_in_no_rows_out(spark, tokenizers, empty_tables, report, first):
    found = report(spark, empty_tables)
    assert found.columns[0] == first
    assert found.collect() == []
