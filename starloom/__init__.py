"""starloom: load, clean and warehouse stock, tweet and mobility data on Spark.

The library is a set of plain ``DataFrame -> DataFrame`` and ``Column -> Column``
functions, grouped as:

* ``starloom.functions`` -- column expressions (ticker rules, epoch dates, tags);
* ``starloom.operators`` -- reusable relational building blocks (latest row per
  key, forward fill, upsert, key checks, as-of join, graph ranking, sketches);
* ``starloom.sources`` -- table access, landed CSV parsing, JDBC, warehouse
  storage with atomic table replacement;
* ``starloom.plans`` -- the batch jobs and reports, each taking the parsed input
  tables and returning a DataFrame;
* ``starloom.streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
