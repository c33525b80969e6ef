"""A small end-to-end pipeline with hand-computed gold, plus follow-up loads."""

import pytest
from helpers import equipment_docs, line, log_lines, sensor_files

from rigwatch.operators.quality import CheckFailed
from rigwatch.plans import jobs
from rigwatch.plans.pipeline import Refinement
from rigwatch.sources import store as S
from rigwatch.sources.deliveries import Deliveries
from helpers import EVENT_SCHEMA

EQUIPMENT = [
    {"equipment_id": 1, "name": "PUMP-A", "group_name": "G1"},
    {"equipment_id": 2, "name": "PUMP-B", "group_name": "G1"},
    {"equipment_id": 3, "name": "VALVE-C", "group_name": "G2"},
    {"equipment_id": 4, "name": "VALVE-D", "group_name": "G2"},
]
ASSIGN = ["1,10", "1,11", "1,12", "2,20", "2,21", "3,30", "4,40"]
# sensor -> (error lines, warning lines)
PLAN = {10: (3, 0), 11: (3, 1), 12: (1, 0), 20: (2, 0), 21: (0, 2), 30: (4, 0), 40: (0, 0)}

EXPECTED_GOLD = {
    (1, 10): (1, "PUMP-A", "G1", 7, 4.5, 10, 3, 1, 1),
    (1, 11): (1, "PUMP-A", "G1", 7, 4.5, 11, 3, 1, 1),
    (1, 12): (1, "PUMP-A", "G1", 7, 4.5, 12, 1, 3, 4),
    (2, 20): (2, "PUMP-B", "G1", 2, 4.5, 20, 2, 1, 3),
    (3, 30): (3, "VALVE-C", "G2", 4, 4.0, 30, 4, 1, 1),
}


def _log(spark, extra=None, name="equipment_failure_sensors_20240101_u1.txt"):
    lines, second = [], 0
    for sensor, (n_err, n_warn) in PLAN.items():
        for level, n in (("ERROR", n_err), ("WARNING", n_warn)):
            for _ in range(n):
                second += 1
                lines.append(line(f"2024-01-01 00:{second // 60:02d}:{second % 60:02d}", level, sensor))
    files = {name: lines}
    files.update(extra or {})
    return log_lines(spark, files)


def _deliveries(spark, log=None, docs=None, csv=None):
    return Deliveries(
        equipment_docs=docs if docs is not None else equipment_docs(spark, [EQUIPMENT]),
        sensor_lines=csv if csv is not None else sensor_files(spark, {"equipment_sensors_20240101_1.csv": ASSIGN}),
        log_lines=log if log is not None else _log(spark),
        stored_events=spark.createDataFrame([], EVENT_SCHEMA),
    )


def _gold_rows(df):
    return {(r.equipment_id, r.sensor_id): tuple(r) for r in df.collect()}


def test_refinement_matches_hand_computed_gold(spark):
    r = Refinement(_deliveries(spark))
    assert r.bronze.count() == 16
    assert r.silver.count() == 13
    assert _gold_rows(r.gold) == EXPECTED_GOLD


def test_jobs_write_the_same_gold_and_rerun_inserts_nothing(spark, scratch):
    d = _deliveries(spark)
    store = S.LayerStore(spark, scratch)
    first = jobs.refresh_all(store, d)
    assert [s.rows_inserted for s in first] == [4, 7, 16, 13, 5]
    assert _gold_rows(store.read(S.GOLD_SUMMARY)) == EXPECTED_GOLD
    again = jobs.refresh_all(store, d)
    assert [s.rows_inserted for s in again[:4]] == [0, 0, 0, 0]
    assert _gold_rows(store.read(S.GOLD_SUMMARY)) == EXPECTED_GOLD


def test_follow_up_loads(spark, scratch):
    d = _deliveries(spark)
    store = S.LayerStore(spark, scratch)
    jobs.refresh_all(store, d)
    new_error = line("2024-01-02 00:00:01", "ERROR", 10)
    both_levels = [line("2024-01-02 00:00:02", "WARNING", 11), line("2024-01-02 00:00:02", "ERROR", 11)]
    stored_warning_key = line("2024-01-01 00:00:07", "ERROR", 11)  # second 7 is sensor 11's warning
    follow = log_lines(
        spark,
        {"equipment_failure_sensors_20240102_u1.txt": [new_error, new_error, *both_levels, stored_warning_key]},
        start_id=1000,
    )
    result = jobs.load_bronze_events(store, follow)
    assert result.rows_inserted == 2
    bronze = {r.id: r.type_msg for r in store.read(S.BRONZE_EVENTS).collect()}
    assert bronze["2024-01-02T00:00:02_11"] == "ERROR"
    assert bronze["2024-01-01T00:00:07_11"] == "WARNING"
    assert jobs.load_silver_failures(store).rows_inserted == 2


def test_renames_and_moves_are_ignored(spark, scratch):
    store = S.LayerStore(spark, scratch)
    jobs.refresh_all(store, _deliveries(spark))
    renamed = equipment_docs(spark, [[{"equipment_id": 1, "name": "RENAMED", "group_name": "G9"}]])
    assert jobs.load_bronze_equipment(store, renamed).rows_inserted == 0
    moved = sensor_files(spark, {"equipment_sensors_20240105_2.csv": ["2,10"]})
    assert jobs.load_bronze_sensors(store, moved).rows_inserted == 0
    names = {r.equipment_id: r.name for r in store.read(S.BRONZE_EQUIPMENT).collect()}
    assert names[1] == "PUMP-A"


def test_bad_dimension_deliveries_are_refused_whole(spark, scratch):
    store = S.LayerStore(spark, scratch)
    twice = equipment_docs(
        spark,
        [[{"equipment_id": 5, "name": "X", "group_name": "G"}, {"equipment_id": 5, "name": "X", "group_name": "G"}]],
    )
    res = jobs.load_bronze_equipment(store, twice)
    assert res.rows_inserted == 0 and res.refused.count() == 1
    bad_csv = sensor_files(spark, {"equipment_sensors_20240101_1.csv": ["x,50", "1,51"]})
    res = jobs.load_bronze_sensors(store, bad_csv)
    assert res.rows_inserted == 0 and res.refused.count() == 1


def test_unresolved_failure_blocks_silver(spark, scratch):
    orphan = {"equipment_failure_sensors_20240103_u1.txt": [line("2024-01-03 00:00:01", "ERROR", 99)]}
    store = S.LayerStore(spark, scratch)
    d = _deliveries(spark, log=_log(spark, extra=orphan))
    jobs.load_bronze_equipment(store, d.equipment_docs)
    jobs.load_bronze_sensors(store, d.sensor_lines)
    assert jobs.load_bronze_events(store, d.log_lines).rows_inserted == 17
    with pytest.raises(CheckFailed):
        jobs.load_silver_failures(store)
    assert store.read(S.SILVER_FAILURES).count() == 0


def test_unresolved_warning_does_not_block_silver(spark, scratch):
    orphan = {"equipment_failure_sensors_20240103_u1.txt": [line("2024-01-03 00:00:01", "WARNING", 99)]}
    store = S.LayerStore(spark, scratch)
    jobs.refresh_all(store, _deliveries(spark, log=_log(spark, extra=orphan)))
    assert store.read(S.SILVER_FAILURES).count() == 13


def test_bad_level_file_is_refused_whole(spark):
    bad = {"equipment_failure_sensors_20240104_u1.txt": [
        line("2024-01-04 00:00:01", "ERROR", 10), line("2024-01-04 00:00:02", "INFO", 10)]}
    r = Refinement(_deliveries(spark, log=_log(spark, extra=bad)))
    assert r.bronze_inserts.count() == 16
    assert [x.file_name for x in r.bronze_inserts.select("file_name").distinct().collect()] == [
        "equipment_failure_sensors_20240101_u1.txt"
    ]


def test_ignores_files_not_named_like_logs(spark):
    partial = {"equipment_failure_sensors_20240104_u1.txt.partial": [line("2024-01-04 00:00:01", "ERROR", 10)]}
    r = Refinement(_deliveries(spark, log=_log(spark, extra=partial)))
    assert r.bronze_inserts.count() == 16
