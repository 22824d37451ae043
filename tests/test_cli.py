"""The command line lists jobs, runs a report, and runs an operational job."""

from __future__ import annotations

from waitlens.__main__ import main, reporting_jobs
from waitlens.session import new_work_dir


def test_list_names_every_reporting_job(capsys):
    assert main(["list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert {"park_wait_stats", "consolidate_wait_history", "build_park_catalog", "pilot_feature_split"} <= listed
    assert listed == set(reporting_jobs())


def test_run_report_and_consolidation(spark, sf0001):
    out = new_work_dir(spark, "cli")
    assert main(["run", "park_wait_stats", "--source", sf0001, "--out", f"{out}/stats", "--master", "local[2]"]) == 0
    assert spark.read.parquet(f"{out}/stats").columns == ["park_name", "avg_wait_time", "max_wait_time"]
    assert main(["consolidate", "--source", sf0001, "--table", f"{out}/history", "--reports", f"{out}/audit",
                 "--master", "local[2]"]) == 0
    assert spark.read.parquet(f"{out}/audit/stage_counts").count() == 6
    assert main(["run", "no_such_job", "--source", sf0001, "--out", f"{out}/x"]) == 2
