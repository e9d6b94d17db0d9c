"""Parse landed CSV files kept as one row per physical line.

The landing table has ``file_name``, ``line_no`` (1-based) and ``line``.  Two
kinds of file arrive:

* company-value files -- a header naming the price columns in any order, then
  unquoted comma-separated bars;
* tweet exports -- a header, then 13 fields by position, optionally quoted,
  with quoted fields that may span lines.

Everything is expressed as DataFrame operations partitioned by file, so many
files parse in parallel; only multi-line tweet records are regrouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRICE_FILE_PREFIX = "company_values_"
TWEET_FILE_PREFIX = "tweets_segmented_toned_priced_"

# Value columns of the price staging table, in table order, with their types.
PRICE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("ticker_symbol", "string"),
    ("day_date", "date"),
    ("close_value", "double"),
    ("volume", "bigint"),
    ("open_value", "double"),
    ("high_value", "double"),
    ("low_value", "double"),
)

# Columns of the tweet staging table, in file (and table) order, with their types.
TWEET_COLUMNS: tuple[tuple[str, str], ...] = (
    ("ID", "bigint"),
    ("Date", "bigint"),
    ("Text", "string"),
    ("Likes", "int"),
    ("Retweets", "int"),
    ("Replies", "int"),
    ("Quotes", "int"),
    ("Ticker", "string"),
    ("Hashtag", "string"),
    ("SegmentedText", "string"),
    ("Segmented", "string"),
    ("Tone", "string"),
    ("price", "double"),
)


def _without_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\r$", "")


def parse_iso_date(text: Column) -> Column:
    """A DATE only for a valid ``yyyy-MM-dd`` field, else null."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def typed(text: Column, type_name: str) -> Column:
    """Convert one text field; values that do not parse become null."""
    if type_name == "string":
        return text
    if type_name == "date":
        return parse_iso_date(text)
    return text.try_cast(type_name)


def parse_price_files(landing: DataFrame, prefix: str = PRICE_FILE_PREFIX) -> DataFrame:
    """Typed bars of the company-value files, bound by header name.

    One row per non-empty data line: ``file_name, line_no`` and the seven price
    columns.  Unknown header names are ignored, missing fields are null and
    values that do not parse are null.
    """
    lines = (landing.where(F.col("file_name").startswith(prefix))
             .select("file_name", "line_no", _without_cr(F.col("line")).alias("text")))
    # One small row per file goes to all tasks; the lines stay where they are.
    headers = (lines.where(F.col("line_no") == 1)
               .select("file_name", F.split(F.col("text"), ",").alias("header")))
    body = (lines.where((F.col("line_no") > 1) & (F.col("text") != ""))
            .select("file_name", "line_no", F.split(F.col("text"), ",").alias("fields")))
    return bind_price_fields(body.join(F.broadcast(headers), "file_name", "inner"))


def bind_price_fields(rows: DataFrame) -> DataFrame:
    """The typed price columns of rows that hold their ``fields`` and their file's ``header``."""
    cols = [F.col("file_name"), F.col("line_no")]
    for name, type_name in PRICE_COLUMNS:
        pos = F.array_position(F.transform("header", lambda h: F.trim(h)), name)
        raw = F.when(pos > 0, F.try_element_at("fields", pos.cast("int")))
        cols.append(typed(raw, type_name).alias(name))
    return rows.select(*cols)


# The inside of a quoted field up to its closing quote: "" and \" each stand for one quote.
# Every repetition is possessive, so texts of any length are matched in a loop, without backtracking.
QUOTED = r'(?:[^"\\]++|\\"|""|\\)*+'
# A field that ends on its line: quoted (what follows the closing quote belongs to it), plain or empty.
CLOSED_FIELD = rf'(?:"{QUOTED}"[^,]*+|[^",][^,]*+|)'
OPENS_QUOTE = rf'(?:{CLOSED_FIELD},)*+"{QUOTED}'


def ends_in_quotes(text: Column, starts_in_quotes: bool = False) -> Column:
    """Whether a text ends inside a quoted field, given whether it starts in one."""
    pattern = rf'{QUOTED}(?:"[^,]*+,{OPENS_QUOTE})?+' if starts_in_quotes else OPENS_QUOTE
    return text.rlike(rf"\A{pattern}\z")


def _quote_transition(text: Column) -> Column:
    """A line's effect on the quote state, in two bits.

    Bit 0: it ends inside quotes when it starts outside; bit 1: when it starts inside.
    """
    code = ends_in_quotes(text).cast("int") + 2 * ends_in_quotes(text, True).cast("int")
    return F.when(text.contains('"'), code).otherwise(2)


def record_fields(raw: Column) -> Column:
    """The fields of a whole record; an unquoted ``\\N`` is null, and a quote left open ends with the record."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), raw), F.lit(rf',("{QUOTED}(?:"[^,]*+)?+|[^",][^,]*+|)'), F.lit(1))

    def value(field: Column) -> Column:
        inside = F.regexp_replace(F.regexp_extract(field, rf'\A"({QUOTED})', 1), r'\\"|""', '"')
        behind = F.regexp_replace(field, rf'\A"{QUOTED}"?+', "")
        return F.when(field.startswith('"'), F.concat(inside, behind)).when(field != "\\N", field)

    return F.transform(fields, value)


# Lines of one file are processed in chunks of this many lines: windows run
# per (file, chunk), and only a one-row-per-chunk summary is ordered per file.
LINES_PER_CHUNK = 1 << 16


def _quote_states(lines: DataFrame, chunk_lines: int) -> DataFrame:
    """Add ``inside``: whether each line starts inside a quoted field.

    Each line's effect on the quote state is one of: reset to outside, reset
    to inside, flip, or keep (two-bit code from :func:`_quote_transition`).  The
    state before a line is the last reset before it, flipped once per flip
    since.  This prefix is computed inside each chunk of lines; each chunk's
    net effect (a reset value or a flip parity) is composed over the chunks
    of the file in order, and the resulting chunk start state is joined back.
    """
    is_reset = F.col("fx").isin(0, 3)
    is_flip = (F.col("fx") == 1).cast("int")
    keyed = lines.withColumn("chunk", F.floor(F.col("line_no") / F.lit(chunk_lines)))
    in_chunk = Window.partitionBy("file_name", "chunk").orderBy("line_no")
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    keyed = keyed.withColumn("flips", F.sum(is_flip).over(upto))
    reset_mark = F.when(is_reset, F.struct(F.col("flips").alias("at"), (F.col("fx") == 3).cast("int").alias("v")))
    keyed = (keyed.withColumn("last_reset", F.last(reset_mark, ignorenulls=True).over(before))
             .withColumn("flips_before", F.col("flips") - is_flip))
    # Net effect of every chunk: a reset value at its end, or a flip parity.
    summary = keyed.groupBy("file_name", "chunk").agg(
        F.max_by(reset_mark, F.when(is_reset, F.col("line_no"))).alias("r"),
        F.sum(is_flip).alias("total_flips"))
    summary = summary.select(
        "file_name", "chunk", F.col("r").isNotNull().alias("resets"),
        F.when(F.col("r").isNotNull(), (F.col("r.v") + F.col("total_flips") - F.col("r.at")) % 2).alias("end_value"),
        F.col("total_flips"))
    by_file = Window.partitionBy("file_name").orderBy("chunk")
    prior = by_file.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("cum_flips", F.sum("total_flips").over(by_file.rowsBetween(Window.unboundedPreceding, 0)))
    last_chunk_reset = F.last(F.when(F.col("resets"), F.struct(F.col("cum_flips").alias("at"), F.col("end_value").alias("v"))),
                              ignorenulls=True).over(prior)
    flips_prior = F.coalesce(F.sum("total_flips").over(prior), F.lit(0))
    starts = summary.select("file_name", "chunk", (
        (F.coalesce(last_chunk_reset["v"], F.lit(0)) + flips_prior - F.coalesce(last_chunk_reset["at"], F.lit(0))) % 2
    ).alias("chunk_start"))
    # Only the summary is broadcast: left to choose, Spark may send a small batch's lines through the driver.
    joined = keyed.join(F.broadcast(starts), ["file_name", "chunk"])
    state = F.when(F.col("last_reset").isNotNull(),
                   (F.col("last_reset.v") + F.col("flips_before") - F.col("last_reset.at")) % 2
                   ).otherwise((F.col("chunk_start") + F.col("flips_before")) % 2)
    return joined.withColumn("inside", state == 1).drop("flips", "last_reset", "flips_before", "chunk_start")


def _record_lines(lines: DataFrame) -> DataFrame:
    """Add ``record_line``: the first line of the record each line belongs to.

    Record starts have increasing line numbers, so a line's record is the
    greatest start at or before it: a running maximum inside the chunk, and
    the maximum of earlier chunks carried in from a per-chunk summary.
    """
    start_no = F.when(F.col("starts"), F.col("line_no"))
    in_chunk = (Window.partitionBy("file_name", "chunk").orderBy("line_no")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = lines.withColumn("local_start", F.max(start_no).over(in_chunk))
    summary = lines.groupBy("file_name", "chunk").agg(F.max(start_no).alias("chunk_last_start"))
    carry = summary.select("file_name", "chunk", F.max("chunk_last_start").over(
        Window.partitionBy("file_name").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)).alias("carry"))
    return (local.join(F.broadcast(carry), ["file_name", "chunk"])
            .withColumn("record_line", F.coalesce(F.col("local_start"), F.col("carry")))
            .drop("local_start", "carry"))


def tweet_records(landing: DataFrame, prefix: str = TWEET_FILE_PREFIX,
                  chunk_lines: int = LINES_PER_CHUNK) -> DataFrame:
    """Complete records of the tweet exports, before binding.

    Columns: ``file_name, line_no`` (first physical line), ``raw`` (physical
    lines joined with a newline, each without its trailing carriage return),
    ``fields`` (array of field values, unquoted ``\\N`` as null) and
    ``open_quote`` (the file ended inside the record's quoted field).

    No step orders a whole file in one task: quote states and record starts
    are prefix scans done per chunk of lines with a carry between chunks, and
    only records that span lines are regrouped.
    """
    lines = (landing.where(F.col("file_name").startswith(prefix) & (F.col("line_no") > 1))
             .select("file_name", "line_no", _without_cr(F.col("line")).alias("text"))
             .withColumn("fx", _quote_transition(F.col("text"))))
    lines = _quote_states(lines, chunk_lines)
    # Empty lines between records are skipped; every other line outside
    # quotes starts a record, and lines inside quotes continue it.
    lines = (lines.where(F.col("inside") | (F.col("text") != ""))
             .withColumn("starts", ~F.col("inside")))
    # A record continues onto the next physical line when this line ends
    # inside quotes: bit 1 of its code if it starts inside, else bit 0.
    ends_inside = F.when(F.col("inside"), F.shiftright(F.col("fx"), 1)).otherwise(F.col("fx")).bitwiseAND(1) == 1
    lines = lines.withColumn("continued", ends_inside)
    single = (lines.where(F.col("starts") & ~F.col("continued"))
              .select("file_name", "line_no", F.col("text").alias("raw")))
    spanning = _record_lines(lines.where(F.col("inside") | F.col("continued")))
    multi = (spanning.where(F.col("record_line").isNotNull())
             .groupBy("file_name", "record_line")
             .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "text"))),
                                           lambda s: s["text"]), "\n").alias("raw"))
             .withColumnRenamed("record_line", "line_no"))
    records = single.unionByName(multi)
    return records.select("file_name", "line_no", "raw", record_fields(F.col("raw")).alias("fields"),
                          ends_in_quotes(F.col("raw")).alias("open_quote"))


def bind_tweet_records(records: DataFrame) -> DataFrame:
    """Accepted records bound by position to the 13 tweet columns."""
    ok = records.where(~F.col("open_quote") & (F.size("fields") == len(TWEET_COLUMNS)))
    cols = [F.col("file_name"), F.col("line_no")]
    for i, (name, type_name) in enumerate(TWEET_COLUMNS):
        field = F.get("fields", F.lit(i))
        if type_name != "string":
            field = F.when(field != "", field)
        cols.append(typed(field, type_name).alias(name))
    return ok.select(*cols)


def parse_tweet_files(landing: DataFrame, prefix: str = TWEET_FILE_PREFIX) -> DataFrame:
    """Typed tweet rows of the exports; malformed records are left out."""
    return bind_tweet_records(tweet_records(landing, prefix))


REJECTED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("reason", T.StringType()), T.StructField("field_count", T.IntegerType()),
    T.StructField("raw", T.StringType()),
])


def rejected_tweet_records(records: DataFrame) -> DataFrame:
    """Records that cannot be loaded, with the reason, for repair."""
    n = F.size("fields")
    reason = (F.when(F.col("open_quote"), F.lit("open_quote"))
              .when(n < len(TWEET_COLUMNS), F.lit("too_few_fields"))
              .when(n > len(TWEET_COLUMNS), F.lit("too_many_fields")))
    return (records.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "reason", n.cast("int").alias("field_count"), "raw"))


def _parsed_schema(columns: tuple[tuple[str, str], ...]) -> T.StructType:
    kinds = {"bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(), "double": T.DoubleType(), "date": T.DateType()}
    return T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()),
                         *(T.StructField(name, kinds[kind]) for name, kind in columns)])


PARSED_PRICE_SCHEMA, PARSED_TWEET_SCHEMA = _parsed_schema(PRICE_COLUMNS), _parsed_schema(TWEET_COLUMNS)
