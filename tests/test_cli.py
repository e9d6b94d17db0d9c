"""The command-line runner writes a job's result to a new folder."""

import tempfile

from starloom import __main__ as cli
from starloom.plans import reports


def test_cli_lists_and_runs_jobs(spark, sf001, capsys):
    assert cli.main(["list"]) == 0
    assert "star_schema_load" in capsys.readouterr().out.split()
    out = tempfile.mkdtemp(prefix="cli-test-") + "/top"
    assert cli.main(["run", "top_stock_days", "--data", sf001, "--out", out]) == 0
    written = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert written == sorted(tuple(r) for r in reports.run_top_stock_days(spark, sf001).collect())
