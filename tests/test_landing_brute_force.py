"""The distributed tweet-file parser against a sequential reading of each file."""

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from csvreading import QUOTED, quote_transition, scan, split_record
from starloom.plans import loads
from starloom.sources import landing


def sequential_parse(root):
    rows = duckdb.sql(
        f"SELECT file_name, line_no, line FROM '{root}/landing_lines.parquet' "
        "WHERE starts_with(file_name, 'tweets_segmented_toned_priced_') ORDER BY file_name, line_no").fetchall()
    files = {}
    for f, n, line in rows:
        files.setdefault(f, []).append((n, line))
    ok, bad = {}, {}
    for f, lines in files.items():
        cur = None
        for n, line in lines:
            if n == 1:
                continue
            text = line[:-1] if line.endswith("\r") else line
            if cur is None:
                if text == "":
                    continue
                cur = [n, [text]]
            else:
                cur[1].append(text)
            raw = "\n".join(cur[1])
            if scan(raw, False) != QUOTED:
                values, _ = split_record(raw)
                (ok if len(values) == 13 else bad)[(f, cur[0])] = values
                cur = None
        if cur is not None:
            bad[(f, cur[0])] = None
    return ok, bad


@pytest.mark.parametrize("chunk_lines", [3, landing.LINES_PER_CHUNK])
def test_tweet_parse_matches_sequential_reading(spark, sf001, chunk_lines):
    # Tiny chunks put many chunk boundaries inside files and inside multi-line records.
    ok, bad = sequential_parse(sf001)
    records = landing.tweet_records(spark.read.parquet(f"{sf001}/landing_lines.parquet"), chunk_lines=chunk_lines)
    parsed = {(r.file_name, r.line_no): r for r in landing.bind_tweet_records(records).collect()}
    rejected = {(r.file_name, r.line_no) for r in landing.rejected_tweet_records(records).collect()}
    assert set(parsed) == set(ok)
    assert rejected == set(bad)
    for key, values in ok.items():
        assert parsed[key].Text == values[2]
        assert parsed[key].Tone == values[11]


def test_tweet_load_appends_and_reports(spark, sf001):
    base = spark.read.parquet(f"{sf001}/tweets.parquet")
    report = {tuple(r) for r in loads.run_tweet_csv_load_monthly_mentions(spark, sf001).collect()}
    from starloom.plans.mentions import monthly_ticker_mentions
    staged = base.unionByName(landing.parse_tweet_files(spark.read.parquet(f"{sf001}/landing_lines.parquet"))
                              .select(*base.columns))
    assert report == {tuple(r) for r in monthly_ticker_mentions(staged).collect()}


def test_expressions_match_reading_by_character(spark):
    draw = random.Random(6)
    texts = ["".join(draw.choice('"",\\\\aN \n') for _ in range(draw.randint(0, 12))) for _ in range(4000)]
    texts += ['"' + '""' * 50_000 + '",x', '"' + '\\"a' * 50_000, ('"a",' * 30_000) + "b", "\\N," * 3 + "é"]
    rows = spark.createDataFrame([(text,) for text in texts], "text string").select(
        "text", landing.record_fields(F.col("text")).alias("fields"), landing.ends_in_quotes(F.col("text")).alias("open"),
        landing.ends_in_quotes(F.col("text"), True).alias("stays")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.fields, row.open) == split_record(row.text)
        assert int(row.open) + 2 * int(row.stays) == quote_transition(row.text)


def test_no_line_leaves_the_jvm(spark, sf001):
    plan = loads.run_tweet_file_parse(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
