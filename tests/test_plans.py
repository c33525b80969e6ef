"""Plan shape: native parsing, pushed-down scans, no whole-pipeline repeats."""

import os

from rigwatch.plans import queries as q
from rigwatch.plans.pipeline import Refinement


def _plan(df):
    """The executed plan; for adaptive plans, the final one only."""
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_parse_stays_in_the_jvm(spark, data_root):
    plan = _plan(q.parse_failure_log(spark, os.path.join(data_root, "sf0.001")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert python_node not in plan


def test_log_scan_is_pruned_and_filtered(spark, data_root):
    r = Refinement.from_folder(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(r.run_accepted.select("id"))
    assert "StringContains(file_name,equipment_failure_sensors)" in plan
    assert "line_no" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_parse_runs_once_per_load(spark, data_root):
    r = Refinement.from_folder(spark, os.path.join(data_root, "sf0.001"))
    df = r.bronze_inserts
    df.collect()
    # Both branches (the load and the list of refused files) read the same
    # per-file dedupe; Spark reuses its shuffle, so the log is parsed once.
    plan = _plan(df)
    assert plan.count("Generate inline") == 1
    assert "ReusedExchange" in plan
