"""Relational databases through Spark's JDBC source and sink.

Writes are batched inserts (``batchsize`` rows per round trip) issued by every
task in parallel; reads can be split on a numeric column so that several
tasks fetch ranges of the table at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, url: str, table: str, batchsize: int = 1000, replace: bool = True,
                properties: dict | None = None) -> None:
    """Insert ``df`` into ``table`` in batches, replacing its rows when ``replace``.

    Replacement truncates the table (keeping its definition) instead of
    dropping it.
    """
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", batchsize).option("truncate", "true"))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode("overwrite" if replace else "append").save()


def read_table(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
               partition_column: str | None = None, bounds: tuple[int, int] | None = None,
               partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Read a table (or the result of ``query``) over JDBC, optionally in parallel ranges."""
    reader = spark.read.format("jdbc").option("url", url)
    reader = reader.option("query", query) if query is not None else reader.option("dbtable", table)
    if partition_column and bounds:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", bounds[0])
                  .option("upperBound", bounds[1]).option("numPartitions", partitions))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def export_report(report: DataFrame, url: str, table: str, batchsize: int = 1000,
                  properties: dict | None = None) -> DataFrame:
    """Write a report to a database table in batches and return the rows read back."""
    write_table(report, url, table, batchsize, True, properties)
    return read_table(report.sparkSession, url, table=table, properties=properties)
