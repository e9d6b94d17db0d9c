"""Keep one row per key: the row that sorts last by an ordering column.

Written as an aggregate over structs, so Spark runs a partial (map-side)
aggregation before the shuffle: a key holding a third of all rows is reduced
to one row per input partition first, and no window is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Column | str | Sequence[Column | str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``; all other columns from the row with the greatest ``order``.

    ``order`` is one column or several compared in turn (later ones break
    ties), such as a load sequence number; a null sorts below every value.
    Nulls in value columns are carried over as they are.  If ``order`` names
    every value column, each value is shuffled only once.
    """
    orders = [order] if isinstance(order, (str, Column)) else list(order)
    value_cols = [c for c in (columns or df.columns) if c not in keys]
    parts = []
    for i, o in enumerate(orders):
        oc = F.col(o) if isinstance(o, str) else o
        parts += [oc.isNotNull().alias(f"p{i}"), oc.alias(f"v{i}")]
    rank = F.struct(*parts)
    fields = {o: f"v{i}" for i, o in enumerate(orders) if isinstance(o, str)}
    if all(c in fields for c in value_cols):
        row = F.max(rank)
    else:
        row, fields = F.max_by(F.struct(*[F.col(c) for c in value_cols]), rank), {c: c for c in value_cols}
    return (df.groupBy(*keys).agg(row.alias("_row"))
            .select(*[F.col(k) for k in keys], *[F.col(f"_row.{fields[c]}").alias(c) for c in value_cols]))


def last_non_null_per_key(df: DataFrame, keys: Sequence[str], value: str, order: str,
                          value_alias: str | None = None) -> DataFrame:
    """Per key, the value of ``value`` on the greatest-``order`` row where it is not null.

    Keys whose values are all null are absent.  Also returns that row's ``order``.
    """
    present = df.where(F.col(value).isNotNull())
    return (present.groupBy(*keys)
            .agg(F.max_by(F.struct(F.col(value).alias("v"), F.col(order).alias("o")), F.col(order)).alias("_w"))
            .select(*keys, F.col("_w.v").alias(value_alias or value), F.col("_w.o").alias(order)))
