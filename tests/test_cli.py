"""The command line lists every job and writes a job's result."""

import os

from rowcheck.__main__ import JOBS, main


def test_list(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out.splitlines()
    assert len(out) == len(JOBS)
    assert all(": " in line and line.split(": ", 1)[1] for line in out)


def test_run_writes_result(spark, sf_small, tmp_path):
    out = str(tmp_path / "top_stores")
    assert main(["top_stores", "--data", sf_small, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["store_id", "invalid_events"]
    assert 0 < written.count() <= 20
    assert os.path.isdir(out)
