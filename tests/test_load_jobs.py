"""Stored results of the load jobs: clean reruns, reports, unresolved failures, pruning, time zones."""

import datetime as dt
import random
import statistics
import threading

import pytest
from helpers import EVENT_SCHEMA, equipment_docs, line, log_lines, sensor_files

from rigwatch.operators.quality import CheckFailed
from rigwatch.operators.parsing import accepted_lines, parse_log_lines
from rigwatch.plans import jobs
from rigwatch.plans import event_loads as ev
from rigwatch.session import materialize, temporary_stages
from rigwatch.sources import store as S
from rigwatch.sources.deliveries import Deliveries

FILE = "equipment_failure_sensors_20240310_u1.txt"


def deliveries(spark, lines):
    return Deliveries(
        equipment_docs=equipment_docs(spark, [[{"equipment_id": 1, "name": "PUMP", "group_name": "G"}]]),
        sensor_lines=sensor_files(spark, {"equipment_sensors_20240101_1.csv": ["1,10"]}),
        log_lines=log_lines(spark, {FILE: lines}),
        stored_events=spark.createDataFrame([], EVENT_SCHEMA),
    )


def test_hours_that_a_clock_change_skips_keep_their_events(spark, scratch):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        store = S.LayerStore(spark, scratch)
        times = ["2024-03-10 02:30:00", "2024-03-10 03:30:00"]
        jobs.load_bronze_events(store, log_lines(spark, {FILE: [line(t, "ERROR", 10) for t in times]}))
        ids = sorted(r.id for r in store.read(S.BRONZE_EVENTS).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert ids == ["2024-03-10T02:30:00_10", "2024-03-10T03:30:00_10"]


def test_rerun_adds_nothing_and_every_stage_reports(spark, scratch):
    d = deliveries(spark, [line("2024-03-10 00:00:01", "ERROR", 10), "broken", " "])
    store = S.LayerStore(spark, scratch)
    jobs.refresh_all(store, d)
    tables = [S.BRONZE_EQUIPMENT, S.BRONZE_SENSORS, S.BRONZE_EVENTS, S.SILVER_FAILURES, S.GOLD_SUMMARY, S.QUARANTINE_LINES]
    before = [store.read(t).count() for t in tables]
    jobs.refresh_all(store, d)
    assert before == [1, 1, 1, 1, 1, 2] == [store.read(t).count() for t in tables]
    reports = store.read(S.LOAD_REPORTS).groupBy("stage").count().collect()
    assert {r.stage: r["count"] for r in reports} == {s: 2 for s in ("bronze_equipment", "bronze_sensors", "bronze_events", "silver", "gold")}


def test_all_unresolved_failures_are_stored_and_the_stage_is_named(spark, scratch):
    d = deliveries(spark, [line(f"2024-03-10 00:00:{i:02d}", "ERROR", 77) for i in range(20)])
    store = S.LayerStore(spark, scratch)
    with pytest.raises(CheckFailed):
        jobs.refresh_all(store, d)
    assert store.read(S.SILVER_UNRESOLVED).count() == 20
    assert [r.stage for r in store.read(S.LOAD_REPORTS).where("status like 'failed%'").collect()] == ["silver"]


def test_only_the_days_of_a_batch_are_read(spark, scratch):
    store = S.LayerStore(spark, scratch)
    jobs.load_bronze_events(store, log_lines(spark, {FILE: [line(f"2024-03-{d} 00:00:01", "ERROR", 10) for d in (10, 11, 12)]}))
    stored = store.read_for_dates(S.BRONZE_EVENTS, [dt.date(2024, 3, 11)])
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan and "= 2024-03-11" in plan.split("PartitionFilters")[1] and stored.count() == 1


def test_backfill_prefers_failures_over_earlier_files(spark, scratch):
    files = {FILE: [line("2024-03-10 00:00:01", "WARNING", 10)], FILE.replace("u1", "u2"): [line("2024-03-10 00:00:01", "ERROR", 10)]}
    store = S.LayerStore(spark, scratch)
    assert jobs.backfill_bronze_events(store, log_lines(spark, files)).rows_inserted == 1
    assert [r.type_msg for r in store.read(S.BRONZE_EVENTS).collect()] == ["ERROR"]


def silver(spark, rows):
    schema = "id string, equipment_id long, name string, group_name string, sensor_id long, type_msg string, temperature float, vibration float, ts_utc timestamp_ntz"
    return spark.createDataFrame([(f"{t}_{s}", e, f"E{e}", g, s, m, v, v, dt.datetime.fromisoformat(t)) for t, e, g, s, m, v in rows], schema)


def test_a_job_keeps_its_intermediate_rows_while_another_ends(spark):
    started, ended = threading.Event(), threading.Event()

    def other_job():
        with temporary_stages(spark):
            materialize(spark.range(3))
            started.wait()
        ended.set()

    thread = threading.Thread(target=other_job)
    thread.start()
    with temporary_stages(spark):
        rows = materialize(spark.range(5))
        started.set()
        assert ended.wait(60) and rows.count() == 5
    thread.join()


def test_prepared_rows_count_once_they_are_published(spark, scratch):
    store = S.LayerStore(spark, scratch)
    event = ("a.txt", "2024-03-10T00:00:01_10", "ERROR", 10, 1.0, 2.0, dt.datetime(2024, 3, 10, 0, 0, 1))
    rows = spark.createDataFrame([event], "file_name string, " + S.SCHEMAS[S.BRONZE_EVENTS])
    prepared = store.prepare(rows, S.BRONZE_EVENTS)
    assert [tuple(r) for r in prepared.rows.collect()] == [event] and store.read(S.BRONZE_EVENTS).isEmpty()
    assert store.publish(prepared) == 1 and [tuple(r) for r in store.read(S.BRONZE_EVENTS).collect()] == [event[1:]]


def test_first_run_is_chosen_from_lines_as_from_kept_events(spark):
    times = ["2024-03-10 00:00:01", "2024-03-10 00:00:02"]
    files = {FILE: [line(times[0], level, 10) for level in ("WARNING", "ERROR", "ERROR")], FILE.replace("u1", "u2"): [line(t, "WARNING", 10) for t in times]}
    files[FILE.replace("u1", "u0")] = [line(times[0], "ERROR", 10), line(times[1], "INFO", 10)]
    lines = accepted_lines(parse_log_lines(log_lines(spark, files)))
    kept = ev.loadable_events(ev.dedupe_per_file(lines))
    for choose in (ev.first_run_events, ev.best_events):
        got = sorted(map(tuple, choose(ev.loadable_lines(lines)).collect()))
        assert got == sorted(map(tuple, choose(kept).collect())) and len(got) == 2


def test_new_events_by_day_are_the_unseen_ones_and_move_once(spark):
    times = ["2024-03-10 00:00:01", "2024-03-10 00:00:02", "2024-03-11 00:00:03", "2024-3-11 0:0:4"]
    files = {FILE: [line(t, "WARNING", 10) for t in times[:2]], FILE.replace("u1", "u2"): [line(t, "ERROR", 10) for t in times]}
    lines = accepted_lines(parse_log_lines(log_lines(spark, files))).localCheckpoint()
    # the second and third are made up: they look like keys of the events, but are others
    ids = ["2024-03-10T00:00:01_10", "2024-03-10T00:00:02_010", "2024-3-11T0:0:4_10", "2024-02-30T00:00:01_10"]
    stored = spark.createDataFrame([(i,) for i in ids], "id string").localCheckpoint()
    for order, choose in ((ev.FIRST_RUN, ev.first_run_events), (ev.BEST_EVENT, ev.best_events)):
        got, want = ev.new_events_by_day(lines.drop("id"), stored, order), ev.unseen(choose(lines), stored)
        columns = ["file_name", *ev.BRONZE_COLUMNS]
        assert sorted(map(tuple, got.select(columns).collect())) == sorted(map(tuple, want.select(columns).collect()))
        assert got.count() == 3 and got.where("event_date = date(ts_utc)").count() == 3
        assert got._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].count("Exchange ") == 1


def test_silver_load_moves_no_failures_to_compare_them_with_an_empty_table(spark, scratch):
    store = S.LayerStore(spark, scratch)
    rows = [("2024-03-10T00:00:01_10", "ERROR", 10, 1.0, 2.0, dt.datetime(2024, 3, 10, 0, 0, 1))]
    found = jobs.new_failures(store, spark.createDataFrame(rows, S.SCHEMAS[S.BRONZE_EVENTS]))
    assert [r.id for r in found.collect()] == [rows[0][0]]
    assert "LeftAnti" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_inserts_from_stored_lines_equal_the_plan_and_move_events_once(spark):
    times = ["2024-03-10 00:00:01", "2024-03-10 00:00:02", "2024-03-10 00:00:03"]
    files = {FILE: [line(t, "WARNING", 10) for t in times[:2]], FILE.replace("u1", "u2"): [line(t, "ERROR", 10) for t in times]}
    files[FILE.replace("u1", "u0")] = [line(times[2], "ERROR", 10), line(times[1], "INFO", 10)]
    lines = accepted_lines(parse_log_lines(log_lines(spark, files)))
    stored = lines.where("id = '2024-03-10T00:00:01_10'").select("id").distinct().localCheckpoint()
    got = ev.plan_stored_inserts(lines.localCheckpoint(), stored)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, ev.plan_bronze_inserts(lines, stored).collect()))
    plan = got._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert got.count() == 2 and plan.count("SortAggregate") == 2  # one choice, before and after its shuffle
