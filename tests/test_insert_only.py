"""The all-runs-at-once insert-only plan against a run-by-run simulation."""

import random

from rigwatch.plans.insert_only import plan_insert_only


def simulate(runs, stored):
    """Apply runs one by one, as a single-writer loader would."""
    table = dict(stored)
    outcome = {}
    for run_id, records in runs:
        new = [(k, v) for k, v in records if k is None or k not in table]
        keys = [k for k, _ in new]
        bad = any(k is None or v is None for k, v in new) or len(keys) != len(set(keys))
        if bad:
            outcome[run_id] = (False, 0)
            continue
        for k, v in new:
            table[k] = v
        outcome[run_id] = (True, len(new))
    return table, outcome


def random_runs(rng, n_runs):
    runs = []
    for r in range(n_runs):
        records = []
        for _ in range(rng.randint(0, 4)):
            key = rng.choice([None, 1, 2, 3, 4, 5, 6]) if rng.random() < 0.9 else None
            value = rng.choice([None, "a", "b", "c"]) if rng.random() < 0.3 else rng.choice(["a", "b"])
            records.append((key, value))
        runs.append((r, records))
    return runs


def test_matches_sequential_loading(spark):
    rng = random.Random(7)
    for trial in range(6):
        runs = random_runs(rng, rng.randint(1, 7))
        stored = {k: "s" for k in rng.sample([1, 2, 3, 4, 5, 6], rng.randint(0, 2))}
        rows = [(f"d{r}", r, k, v) for r, recs in runs for k, v in recs]
        records = spark.createDataFrame(rows, "file_name string, run bigint, k bigint, v string")
        deliveries = spark.createDataFrame([(f"d{r}", r) for r, _ in runs], "file_name string, run bigint")
        stored_df = spark.createDataFrame(list(stored.items()), "k bigint, v string")
        plan = plan_insert_only(records, stored_df, key="k", values=["v"], run_order=["run"], deliveries=deliveries)
        expected_table, expected_runs = simulate(runs, stored)
        got_table = {r.k: r.v for r in plan.final.collect()}
        assert got_table == expected_table, (trial, runs, stored)
        got_runs = {int(r.file_name[1:]): (r.accepted, r.rows_inserted) for r in plan.runs.collect()}
        assert got_runs == expected_runs, (trial, runs, stored)


def test_cascade_through_an_earlier_refusal(spark):
    # Run 0 refuses (key 1 lacks a value); run 1 then stores key 1; run 2 may
    # repeat key 1 because it is no longer new.
    rows = [("d0", 0, 1, None), ("d1", 1, 1, "x"), ("d2", 2, 1, "y"), ("d2", 2, 1, "z")]
    records = spark.createDataFrame(rows, "file_name string, run bigint, k bigint, v string")
    stored = spark.createDataFrame([], "k bigint, v string")
    plan = plan_insert_only(records, stored, key="k", values=["v"], run_order=["run"])
    runs = {r.file_name: (r.accepted, r.reason) for r in plan.runs.collect()}
    assert runs == {"d0": (False, "null_value"), "d1": (True, None), "d2": (True, None)}
    assert [tuple(r) for r in plan.final.collect()] == [(1, "x")]
    changes = {(r.file_name, r.incoming) for r in plan.changes.collect()}
    assert changes == {("d2", "y"), ("d2", "z")}
