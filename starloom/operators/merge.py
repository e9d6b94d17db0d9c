"""Upserts and surrogate keys on DataFrames.

An upsert is ``target`` minus the keys being written, plus the new rows:
new keys are inserted, matched keys are overwritten in every non-key column,
and untouched rows stay as they are.  Because the result depends only on the
two inputs, applying the same batch twice gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.latest import latest_per_key


class DuplicateKeyError(ValueError):
    """An upsert batch holds the same key more than once."""


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str],
           order: str | None = None) -> DataFrame:
    """Merge ``updates`` into ``target`` on ``keys``; the update wins.

    When ``order`` is given, a batch holding a key more than once is first
    reduced to the row with the greatest ``order`` (the last written wins).
    Keys are compared null-safely.
    """
    if order is not None:
        updates = latest_per_key(updates, keys, order).select(*updates.columns)
    cols = target.columns
    cond = [target[k].eqNullSafe(updates[k]) for k in keys]
    kept = target.join(updates.select(*keys), cond, "left_anti")
    return kept.unionByName(updates.select(*cols))


def assert_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`DuplicateKeyError` when any key occurs more than once."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"duplicate key in batch: {dup[0].asDict()}")


def sequential_ids(df: DataFrame, order_by: Sequence[str], bucket: str, start: int | F.Column = 1,
                   id_col: str = "seq") -> DataFrame:
    """Number rows ``start, start + 1, ...`` in ``(bucket, *order_by)`` order.

    Rows are numbered inside their bucket by a window partitioned by the
    bucket; each bucket's offset comes from a cumulative count over a
    one-row-per-bucket summary, so no task sees all rows.
    """
    start_col = start if isinstance(start, F.Column) else F.lit(start)
    counts = df.groupBy(bucket).count()
    offsets = counts.select(bucket, F.coalesce(F.sum("count").over(
        Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    numbered = df.withColumn("_rn", F.row_number().over(Window.partitionBy(bucket).orderBy(*order_by)))
    return (numbered.join(offsets, numbered[bucket].eqNullSafe(offsets[bucket]), "left")
            .drop(offsets[bucket])
            .withColumn(id_col, (start_col + F.col("_offset") + F.col("_rn") - 1).cast("long"))
            .drop("_rn", "_offset"))
