"""Forward fill: replace a null with the nearest earlier non-null value.

Two forms:

* :func:`fill_forward_within` -- within groups (such as a place), using an
  ordinary window partitioned by the group.
* :func:`fill_forward_global` -- over a whole table in one order, with no
  grouping.  A plain window would pull every row into one task, so rows are
  split into ordered buckets (a prefix of the sort key), filled inside their
  bucket, and the value still missing at a bucket's start is carried in from
  a one-row-per-bucket summary.  Only that summary -- one row per bucket, not
  per input row -- is ordered globally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one bucket key are further split by ranges of the tie-break column,
# so a heavy bucket (one date holding many rows) is spread over tasks.
SUB_BUCKET_SPAN = 1 << 20


def fill_forward_within(df: DataFrame, cols: Sequence[str], partition_by: Sequence[str],
                        order_by: Sequence[str]) -> DataFrame:
    """Fill ``cols`` forward inside each ``partition_by`` group in ``order_by`` order."""
    w = (Window.partitionBy(*partition_by).orderBy(*order_by)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumns({c: F.last(F.col(c), ignorenulls=True).over(w) for c in cols})


def fill_forward_global(df: DataFrame, cols: Sequence[str], bucket: str, tiebreak: str,
                        sub_bucket_span: int = SUB_BUCKET_SPAN) -> DataFrame:
    """Fill ``cols`` forward over the whole table in ``(bucket, tiebreak)`` order.

    ``bucket`` is the leading sort column (for example a date) and
    ``tiebreak`` a numeric column that makes the order total (for example a
    load sequence number).  Leading nulls stay null.  Null ``bucket`` values
    sort first, as in an ascending window.
    """
    sub = F.floor(F.col(tiebreak) / F.lit(sub_bucket_span))
    keyed = df.withColumn("_fb", F.struct(F.col(bucket).alias("b"), sub.alias("s")))
    inner = Window.partitionBy("_fb").orderBy(tiebreak).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = keyed.withColumns({f"_in_{c}": F.last(F.col(c), ignorenulls=True).over(inner) for c in cols})
    # Summary: per bucket, the last non-null value of each column.
    summary = keyed.groupBy("_fb").agg(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(tiebreak))).alias(f"_last_{c}") for c in cols
    ])
    # Carry: the last non-null value of any earlier bucket (a small, one-row-per-bucket window).
    before = Window.orderBy("_fb").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select("_fb", *[
        F.last(F.col(f"_last_{c}"), ignorenulls=True).over(before).alias(f"_carry_{c}") for c in cols
    ])
    out = filled.join(carry, "_fb", "left")
    return (out.withColumns({c: F.coalesce(F.col(f"_in_{c}"), F.col(f"_carry_{c}")) for c in cols})
            .drop("_fb", *[f"_in_{c}" for c in cols], *[f"_carry_{c}" for c in cols]))


def fill_constant(df: DataFrame, cols: Sequence[str], value=0) -> DataFrame:
    """Replace nulls in ``cols`` with a constant."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value).cast(df.schema[c].dataType)) for c in cols})


def nan_to_null(col: Column) -> Column:
    """Treat NaN as missing (Spark keeps NaN distinct from null)."""
    return F.when(~F.isnan(col), col)


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Treat NaN as missing in every floating-point column."""
    return df.withColumns({c: nan_to_null(F.col(c)) for c, kind in df.dtypes if kind in ("float", "double")})
