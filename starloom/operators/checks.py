"""Key checks run as queries: the constraints a database would enforce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def primary_key_violations(df: DataFrame, keys: Sequence[str | Column], names: Sequence[str] | None = None,
                           extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """Groups of ``keys`` that repeat or contain a null.

    One row per group: the key columns, ``issue`` ('null_key' when any key
    part is null, else 'duplicate_key') and ``n_rows``; groups with a null
    part are never also reported as duplicates.  ``extra_aggs`` adds
    per-group measures.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    names = list(names or [k if isinstance(k, str) else f"key{i}" for i, k in enumerate(keys)])
    grouped = (df.groupBy(*[c.alias(n) for c, n in zip(key_cols, names)])
               .agg(F.count(F.lit(1)).alias("n_rows"), *extra_aggs))
    any_null = None
    for n in names:
        cond = F.col(n).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    issue = F.when(any_null, F.lit("null_key")).when(F.col("n_rows") > 1, F.lit("duplicate_key"))
    return grouped.withColumn("issue", issue).where(F.col("issue").isNotNull())


def orphans(child: DataFrame, parent: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Child rows whose non-null key has no parent row."""
    present = child
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    return present.join(parent.select(*keys).distinct(), list(keys), "left_anti")
