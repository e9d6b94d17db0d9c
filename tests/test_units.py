"""Small hand-built inputs for the rules that are easy to get wrong."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import csvreading
from starloom.functions import epochs, rules, tags
from starloom.operators.checks import orphans, primary_key_violations
from starloom.operators.fill import fill_forward_global
from starloom.operators.merge import DuplicateKeyError, assert_unique_keys, sequential_ids, upsert
from starloom.plans import mentions, mobility, warehouse

TWEET_SCHEMA = ("ID bigint, Date bigint, Text string, Likes int, Retweets int, Replies int, Quotes int, "
                "Ticker string, Hashtag string, SegmentedText string, Segmented string, Tone string, price double")


def tweets_df(spark, rows):
    full = [(i, d, t, 0, 0, 0, 0, None, None, None, None, None, None) for i, d, t in rows]
    return spark.createDataFrame(full, TWEET_SCHEMA)


def test_first_match_rules(spark):
    texts = ["aapl up", "AAPL trade", "$TSLA and $AAPL", "$GOOG only", "$googl", None, "", "nothing"]
    df = spark.createDataFrame([(t,) for t in texts], "Text string")
    got = [r[0] for r in df.select(rules.first_match(F.col("Text"), rules.MONTHLY_TICKER_RULES)).collect()]
    # 'trade' carries DE; the first rule that occurs wins, not the first in the text.
    assert got == ["AAPL", "DE", "TSLA", "Other", "Other", "Other", "Other", "Other"]
    comp = [r[0] for r in df.select(rules.first_match(F.col("Text"), rules.COMPANY_RULES)).collect()]
    assert comp == ["Apple", "Apple", "Apple", "Other", "Google", "Other", "Other", "Other"]


def test_epoch_boundaries(spark):
    secs = [1577836799, 1577836800, 1609459199, 1609459200, -5, None, 1582934400]
    df = spark.createDataFrame([(s,) for s in secs], "s bigint")
    rows = df.select(epochs.utc_day(F.col("s")).alias("d"), epochs.utc_month(F.col("s")).alias("m"),
                     epochs.in_range(F.col("s"), epochs.YEAR_2020).alias("in2020")).collect()
    assert [r.d for r in rows] == [dt.date(2019, 12, 31), dt.date(2020, 1, 1), dt.date(2020, 12, 31),
                                   dt.date(2021, 1, 1), None, None, dt.date(2020, 2, 29)]
    assert [r.in2020 for r in rows] == [False, True, True, False, False, None, True]
    assert epochs.epoch_bounds(dt.date(2020, 3, 1), dt.date(2020, 4, 30)) == epochs.MARCH_APRIL_2020


def test_session_time_zone_does_not_move_days(spark):
    df = spark.createDataFrame([(1583020800,)], "s bigint")
    before = df.select(epochs.utc_day(F.col("s"))).first()[0]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = df.select(epochs.utc_day(F.col("s"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after == dt.date(2020, 3, 1)


def test_cashtags_and_hashtags(spark):
    df = spark.createDataFrame([("$tsla $TSLA $ABCDEFG $AB1 x$MSFT", "#Börse  #x # #stocks #STOCKS")],
                               "t string, h string")
    row = df.select(tags.cashtags(F.col("t")).alias("c"), tags.hashtags(F.col("h")).alias("h")).first()
    assert sorted(row.c) == ["AB", "MSFT", "TSLA"]
    assert sorted(row.h) == ["börse", "stocks", "x"]


@pytest.mark.parametrize("text,fields,open_quote", [
    ('a,"b,c",d', ["a", "b,c", "d"], False),
    ('"say ""hi""",x', ['say "hi"', "x"], False),
    ('"say \\"hi\\"",x', ['say "hi"', "x"], False),
    ('"two\nlines",x', ["two\nlines", "x"], False),
    ('\\N,"\\N",', [None, "\\N", ""], False),
    ('a,"open', ["a", "open"], True),
])
def test_split_record(text, fields, open_quote):
    assert csvreading.split_record(text) == (fields, open_quote)


def test_quote_transition_codes():
    # Outside quotes a plain line stays outside; inside a quoted field it stays inside.
    assert csvreading.quote_transition("plain,line") == 0b10
    assert csvreading.quote_transition('a,"open') & 1 == 1
    assert csvreading.quote_transition('closes",b') & 2 == 0


def test_tweet_file_records(spark):
    # Made-up landed export lines for the test, including malformed records.
    header = ",".join(n for n, _ in (("ID", 0), ("Date", 0), ("Text", 0), ("Likes", 0), ("Retweets", 0),
                                     ("Replies", 0), ("Quotes", 0), ("Ticker", 0), ("Hashtag", 0),
                                     ("SegmentedText", 0), ("Segmented", 0), ("Tone", 0), ("price", 0)))
    good = '1,1583020800,"hi, $TSLA",5,1,0,0,TSLA,\\N,hi tsla,\\N,Positive,1.5\r'
    multi1 = '2,1583020801,"first'
    multi2 = 'second",12k,1,0,0,AAPL,#x,t,x,Neutral,'
    short = '3,1583020802,short'
    opened = '4,1583020803,"never closed'
    lines = [(1, header + "\r"), (2, good), (3, ""), (4, multi1), (5, multi2), (6, short), (7, opened), (8, "tail")]
    from starloom.sources import landing
    df = spark.createDataFrame([(i, "tweets_segmented_toned_priced_t.csv", n, l) for i, (n, l) in enumerate(lines)],
                               "line_id bigint, file_name string, line_no int, line string")
    parsed = {r.line_no: r for r in landing.parse_tweet_files(df).collect()}
    assert set(parsed) == {2, 4}
    assert parsed[2].Text == "hi, $TSLA" and parsed[2].price == 1.5 and parsed[2].Hashtag is None
    assert parsed[4].Text == "first\nsecond" and parsed[4].Likes is None and parsed[4].price is None
    bad = {r.line_no: (r.reason, r.field_count) for r in landing.rejected_tweet_records(landing.tweet_records(df)).collect()}
    assert bad == {6: ("too_few_fields", 3), 7: ("open_quote", 3)}


def test_price_file_binds_by_header(spark):
    from starloom.sources import landing
    lines = ["volume,ticker_symbol,close_value,adj_close,day_date", "10,AAPL ,1.5,9,2020-03-02",
             "n/a,msft,,1,03/02/2020", "", "7,TSLA"]
    df = spark.createDataFrame([(i, "company_values_t.csv", i + 1, l) for i, l in enumerate(lines)],
                               "line_id bigint, file_name string, line_no int, line string")
    rows = {r.line_no: r for r in landing.parse_price_files(df).collect()}
    assert set(rows) == {2, 3, 5}
    assert (rows[2].ticker_symbol, rows[2].volume, rows[2].close_value, rows[2].day_date) == \
        ("AAPL ", 10, 1.5, dt.date(2020, 3, 2))
    assert (rows[3].volume, rows[3].close_value, rows[3].day_date) == (None, None, None)
    assert (rows[5].ticker_symbol, rows[5].close_value, rows[5].open_value) == ("TSLA", None, None)


def test_global_fill_matches_single_window(spark):
    import random
    rnd = random.Random(7)
    rows = []
    for seq in range(400):
        day = dt.date(2020, 3, 1) + dt.timedelta(days=rnd.randrange(20))
        rows.append((seq * 3 + rnd.randrange(3), day, rnd.choice([None, None, rnd.randrange(-50, 50)])))
    # an all-null bucket and leading nulls
    rows.append((10_000, dt.date(2020, 2, 1), None))
    df = spark.createDataFrame(rows, "src_seq long, date date, v long")
    got = {r.src_seq: r.v for r in fill_forward_global(df, ["v"], "date", "src_seq", sub_bucket_span=64).collect()}
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    last, want = None, {}
    for s, _, v in ordered:
        last = v if v is not None else last
        want[s] = last
    assert got == want


def test_upsert_is_idempotent_and_last_write_wins(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k int, v string")
    batch = spark.createDataFrame([(2, "B", 1), (2, "B2", 2), (4, None, 1)], "k int, v string, o int")
    once = upsert(target, batch, ["k"], order="o")
    twice = upsert(once, batch, ["k"], order="o")
    expect = {(1, "a"), (2, "B2"), (3, "c"), (4, None)}
    assert {tuple(r) for r in once.collect()} == expect == {tuple(r) for r in twice.collect()}
    with pytest.raises(DuplicateKeyError):
        assert_unique_keys(batch, ["k"])


def test_key_checks_find_seeded_violations(spark):
    df = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z"), (2, "w")], "k int, v string")
    got = {(r.k, r.issue, r.n_rows) for r in primary_key_violations(df, ["k"]).collect()}
    assert got == {(1, "duplicate_key", 2), (None, "null_key", 1)}
    parent = spark.createDataFrame([(2,)], "k int")
    assert {r.k for r in orphans(df, parent, ["k"]).collect()} == {1}


def test_sequential_ids_are_dense_and_ordered(spark):
    df = spark.createDataFrame([(k,) for k in ["b", "a", "ab", "c", "ca", "aa"]], "key string")
    got = sequential_ids(df.withColumn("bucket", F.substring("key", 1, 1)), ["key"], "bucket", start=10)
    assert [r.key for r in got.orderBy("seq").collect()] == sorted(["b", "a", "ab", "c", "ca", "aa"])
    assert sorted(r.seq for r in got.collect()) == list(range(10, 16))


def _golden_inputs(spark):
    prices = spark.createDataFrame(
        [(1, "AAPL", dt.date(2020, 3, 2), 100.0), (2, "AAPL", dt.date(2020, 3, 3), 101.0),
         (3, "TSLA", dt.date(2020, 3, 2), 700.0), (4, "TSLA", dt.date(2020, 3, 3), 710.0)],
        "src_seq long, ticker_symbol string, day_date date, close_value double")
    tweets = tweets_df(spark, [(1, 1583107200, "$AAPL up"), (2, 1583107200, "aapl and TSLA"),
                               (3, 1583107260, "AAPL trade"), (4, 1583107320, "$TSLA"),
                               (5, 1583107380, "$GOOG"), (6, 1583193600, "$TSLA"), (7, 1583539200, "$AAPL")])
    mob = spark.createDataFrame(
        [(1, "United States", "Georgia", dt.date(2020, 3, 2), -5), (2, "United States", "Georgia", dt.date(2020, 3, 2), -7),
         (3, "United States", "Georgia", dt.date(2020, 3, 2), None), (4, "United States", "Georgia", dt.date(2020, 3, 3), None)],
        "src_seq long, country_region string, sub_region_1 string, date date, "
        "retail_and_recreation_percent_change_from_baseline long")
    return tweets, prices, mob


def test_golden_warehouse_case(spark):
    tweets, prices, mob = _golden_inputs(spark)
    literal = {tuple(r) for r in warehouse.fact_literal_load(tweets, prices, mob).collect()}
    keyed = {tuple(r) for r in warehouse.fact_keyed_build(tweets, prices, mob).collect()}
    d = dt.date(2020, 3, 2)
    assert literal == {(d, 1, 700.0, 1, -7.0), (d, 2, 700.0, 1, -7.0)}
    assert keyed == {(d, 1, 100.0, 3, -7.0), (d, 2, 700.0, 1, -7.0)}
    dates = {tuple(r) for r in warehouse.dim_date_build(tweets, prices).collect()}
    assert dates == {(d, 2, 3, 2020, "Monday"), (dt.date(2020, 3, 3), 3, 3, 2020, "Tuesday")}
    monthly = {tuple(r) for r in mentions.monthly_ticker_mentions(tweets).collect()}
    assert monthly == {("2020-03", "AAPL", 2), ("2020-03", "DE", 1), ("2020-03", "Other", 1), ("2020-03", "TSLA", 3)}


def test_nan_close_is_missing_in_facts(spark):
    tweets, prices, mob = _golden_inputs(spark)
    late = spark.createDataFrame([(8, "AAPL", dt.date(2020, 3, 2), float("nan")), (9, "TSLA", dt.date(2020, 3, 2), float("nan"))],
                                 prices.schema)
    for build in (warehouse.fact_keyed_build, warehouse.fact_literal_load):
        expected = {tuple(r) for r in build(tweets, prices, mob).collect()}
        assert {tuple(r) for r in build(tweets, prices.union(late), mob).collect()} == expected


def test_null_profile_of_empty_input_is_null(spark):
    df = spark.createDataFrame([], "a long, b long")
    assert {r.column_name: r.pct_missing for r in mobility.null_profile(df, ["a", "b"]).collect()} == {"a": None, "b": None}


def test_ema_recursion(spark):
    from starloom.plans.prices import price_ema
    closes = [10.0, 11.0, 9.0, 12.5, 12.0]
    df = spark.createDataFrame([(i + 1, "X", dt.date(2020, 1, 1) + dt.timedelta(days=i), c, 1, c, c, c)
                                for i, c in enumerate(closes)],
                               "src_seq long, ticker_symbol string, day_date date, close_value double, volume long, "
                               "open_value double, high_value double, low_value double")
    got = [r.ema_20 for r in price_ema(df, 20).orderBy("day_date").collect()]
    a, ema, want = 2 / 21, None, []
    for c in closes:
        ema = c if ema is None else a * c + (1 - a) * ema
        want.append(ema)
    assert got == pytest.approx(want, rel=1e-12)


def test_mobility_types_upsert_is_idempotent(spark):
    current = spark.createDataFrame([("retail", "old text"), ("parks", "Parks")], warehouse.DIM_MOBILITY_SCHEMA)
    once = warehouse.dim_mobility_upsert(current)
    twice = warehouse.dim_mobility_upsert(once)
    want = {("parks", "Parks"), *warehouse.MOBILITY_TYPES}
    assert {tuple(r) for r in once.collect()} == want == {tuple(r) for r in twice.collect()}


def test_impute_at_exactly_half_missing_forward_fills(spark):
    rows = [(1, dt.date(2020, 3, 1), 5, None), (2, dt.date(2020, 3, 2), None, None),
            (3, dt.date(2020, 3, 3), 7, None), (4, dt.date(2020, 3, 4), None, 1)]
    df = spark.createDataFrame(rows, "src_seq long, date date, half long, mostly_null long")
    got = {r.src_seq: (r.half, r.mostly_null) for r in
           mobility.impute_by_null_rate(df, ["half", "mostly_null"], "date", "src_seq").collect()}
    # 'half' is exactly 50% missing, so it is carried forward; 75% missing is zero-filled.
    assert got == {1: (5, 0), 2: (5, 0), 3: (7, 0), 4: (7, 1)}


def test_price_rules_on_built_rows(spark):
    from starloom.plans.prices import price_bar_violations
    schema = ("src_seq long, ticker_symbol string, day_date date, close_value double, volume long, "
              "open_value double, high_value double, low_value double")
    rows = [
        (1, "AAPL", dt.date(2020, 3, 2), 10.0, 5, 10.0, 11.0, 9.0),      # clean Monday bar
        (2, " ", dt.date(2020, 3, 7), 10.0, 0, 10.0, 11.0, 9.0),         # blank ticker, Saturday, zero volume
        (3, "tsla ", dt.date(2020, 3, 3), 12.0, 5, 10.0, 9.0, 11.0),     # not clean, high below low, outside
        (4, "XXXX.WHENISSUED", None, None, None, 1.0, 2.0, 0.5),          # too long, no day, no close
    ]
    got = {(r.src_seq, r.rule) for r in price_bar_violations(spark.createDataFrame(rows, schema)).collect()}
    assert got == {
        (2, "null_ticker"), (2, "ticker_not_clean"), (2, "bad_volume"), (2, "non_trading_day"),
        (3, "ticker_not_clean"), (3, "high_below_low"), (3, "outside_range"),
        (4, "ticker_too_long"), (4, "null_day"), (4, "null_price"), (4, "bad_volume"),
    }
