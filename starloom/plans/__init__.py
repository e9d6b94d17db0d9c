"""Batch jobs and reports.

Each module offers DataFrame-level functions (taking the input tables) and
``run_*`` jobs taking ``(spark, data_root)`` that read the inputs and return
the result DataFrame.  Where a result is fully determined, a DuckDB SQL text
beside the code states it independently; the tests compare the two.
"""
