"""Landed CSV files as numbered lines, read straight from their folder.

Files are read in splits, so a large one is spread over many tasks.  A line's
number is its place in its own split plus the lines of the splits before it;
only one row for each split is needed for that.  The lines then have the form
that :mod:`starloom.sources.landing` parses, in batch jobs and streams alike.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.session import materialize

# A file's name within its path, as a regular expression with one group.
FILE_NAME = r"([^/]+)$"


def split_lines(reader, folder: str, prefix: str, names: str = FILE_NAME) -> DataFrame:
    """(path, block, line) of the files in and below ``folder`` whose name starts with ``prefix``.

    ``reader`` is ``spark.read`` or ``spark.readStream``.  Only line feeds end
    a line; a carriage return before one stays.
    """
    path = F.col("_metadata.file_path")
    return (reader.format("text").option("lineSep", "\n").option("recursiveFileLookup", True).load(folder)
            .where(F.regexp_extract(path, names, 1).startswith(prefix))
            .select(path.alias("path"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line")))


def number_lines(lines: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """(file_name, line_no, line) of split lines, numbered from 1 in each file; ``file_name`` is the whole path.

    A stream's batch belongs to a session that always shuffles to the full
    number of partitions.  With the job's own session as ``spark``, later steps
    take as many tasks as the batch needs.
    """
    # Written first, so that the places of the lines are drawn once.
    placed = materialize(lines.withColumn("place", F.monotonically_increasing_id()), "landed-lines", spark)
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (placed.groupBy("path", "block").agg(F.min("place").alias("first"), F.count("*").alias("n"))
              .select("path", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift")))
    return placed.join(F.broadcast(blocks), ["path", "block"]).select(
        F.col("path").alias("file_name"), (F.col("place") + F.col("shift")).cast("int").alias("line_no"), "line")


def short_names(rows: DataFrame, names: str = FILE_NAME) -> DataFrame:
    """Rows of parsed files with the file's name in place of its path."""
    return rows.withColumn("file_name", F.regexp_extract("file_name", names, 1))


def parse_folder(spark: SparkSession, folder: str, prefix: str, parse: Callable[[DataFrame], DataFrame],
                 names: str = FILE_NAME) -> DataFrame:
    """What ``parse`` makes of the numbered lines of the files in ``folder``.

    Files are told apart by path, so equal names in different folders don't mix.
    """
    return short_names(parse(number_lines(split_lines(spark.read, folder, prefix, names))), names)
