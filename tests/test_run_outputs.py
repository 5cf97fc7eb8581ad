"""Stage text of many runs, each in the folder of its own run."""

from __future__ import annotations

from nextword.plans.stages import write_per_run
from nextword.session import work_dir


def test_writing_a_run_lists_only_its_own_files(spark):
    rows = spark.createDataFrame([(run, f"line {run}") for run in range(4)], "run_id bigint, line string").coalesce(1)
    setting = "spark.sql.sources.parallelPartitionDiscovery.threshold"
    before, jobs = spark.conf.get(setting), []
    try:
        for most in (1000, 2):  # more folders than this are listed by a job, whose results go to the driver
            spark.conf.set(setting, most)
            out = work_dir(spark, "listed-runs")
            spark.sparkContext.setJobGroup(out, "runs")
            write_per_run(spark, rows, {run: f"{out}/{run}" for run in range(5)}, "step2")  # the last run has no rows
            jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(out)))
            assert [[r.value for r in spark.read.text(f"{out}/{run}/step2").collect()] for run in range(5)] == [
                *[[f"line {run}"] for run in range(4)], []
            ]
    finally:
        spark.conf.set(setting, before)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1]
