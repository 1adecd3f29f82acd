"""The command line's exit status."""

import pytest

from fareflow import __main__ as command


@pytest.mark.parametrize("passed, status", [(True, 0), (False, 1)])
def test_failed_checks_fail_the_command(spark, monkeypatch, tmp_path, passed, status):
    report = lambda spark, data_dir: spark.createDataFrame(
        [("stg_flights", "airline", "not_null", 0 if passed else 2, passed)],
        "relation string, column string, check string, failures long, passed boolean")
    monkeypatch.setattr(command, "available_jobs", lambda: {"quality_report": report})
    out = str(tmp_path / "report")
    assert command.main(["quality_report", "--data", "unused", "--out", out]) == status
    assert spark.read.parquet(out).count() == 1
