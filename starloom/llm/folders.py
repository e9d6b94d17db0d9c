"""Folders for files that executors write themselves, outside Spark's tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from starloom.session import scratch_path


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as a full URI; without a scheme it lies on the cluster's default file system, as for Spark's own writers."""
    context = spark.sparkContext
    place = context._jvm.org.apache.hadoop.fs.Path(path)
    uri = place.getFileSystem(context._jsc.hadoopConfiguration()).makeQualified(place).toString()
    return f"file://{uri[len('file:'):]}" if uri.startswith("file:/") and not uri.startswith("file://") else uri


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder, as a URI, under the folder that all executors share."""
    return qualified(spark, scratch_path(spark, purpose))
