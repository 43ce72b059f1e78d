"""The command line lists the jobs and runs one."""

from __future__ import annotations

from farebox.__main__ import main
from farebox.plans.catalog import jobs


def test_list_names_every_job(capsys):
    main(["list"])
    listed = {line.split(":")[0] for line in capsys.readouterr().out.splitlines()}
    assert listed == set(jobs())


def test_run_writes_the_result(spark, sf0001, scratch):
    main(["run", "trip_time_deciles", sf0001, "--out", f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").count() == 11


def test_explain_prints_the_plan(spark, sf0001, capsys):
    main(["run", "trip_time_deciles", sf0001, "--explain"])
    assert "Physical Plan" in capsys.readouterr().out
