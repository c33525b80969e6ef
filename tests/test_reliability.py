"""Spells without failures, coinciding failures and completeness of counts, against plain Python."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import pytest
from helpers import EVENT_SCHEMA, line, log_lines

from rigwatch.plans import completeness, reliability

SILVER = "id string, equipment_id long, name string, group_name string, sensor_id long, ts_utc timestamp_ntz"
START = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def failures():
    """Failures of five equipment in two groups over some weeks, many of them close together."""
    draw, found = random.Random(7), set()
    for _ in range(400):
        equipment = draw.choice((1, 1, 1, 2, 3, 4, 5))
        hour = draw.randrange(24 * 40)
        for _ in range(draw.randrange(1, 5)):
            found.add((equipment, equipment * 10 + draw.randrange(3), START + dt.timedelta(hours=hour, seconds=draw.randrange(4) * 300)))
    return sorted(found)


@pytest.fixture(scope="module")
def silver(spark, failures):
    return spark.createDataFrame([(f"{t}_{s}", e, f"E{e}", "AB"[e % 2], s, t) for e, s, t in failures], SILVER)


def test_shares_equal_the_product_over_spell_lengths(silver, failures):
    latest, spells = max(t for _, _, t in failures), defaultdict(list)
    for equipment, rows in itertools.groupby(failures, key=lambda r: r[0]):
        times = sorted({t for _, _, t in rows})
        gaps = [(b - a).total_seconds() for a, b in itertools.pairwise(times)]
        spells["AB"[equipment % 2]] += [(g, True) for g in gaps if g > 3600] + [((latest - times[-1]).total_seconds(), False)]
    expected = {}
    for group, lengths in spells.items():
        for day in range(int(max(n for n, _ in lengths) // 86400) + 1):
            share = 1.0
            for t in {n for n, finished in lengths if finished and n <= day * 86400}:
                share *= 1 - lengths.count((t, True)) / sum(n >= t for n, _ in lengths)
            expected[group, day] = (sum(n >= day * 86400 for n, _ in lengths), pytest.approx(share))
    got = {(r.group_name, r.days): (r.n_spells, r.share_without_failure) for r in reliability.failure_free_time(silver).collect()}
    assert got == expected and len(got) > 4


def test_coincidences_equal_all_pairs_of_failures(silver, failures):
    pairs = Counter(
        (e, *sorted((s, o)))
        for (e, s, t), (f, o, u) in itertools.combinations(failures, 2)
        if e == f and s != o and abs((t - u).total_seconds()) <= 600
    )
    each = Counter(s for _, s, _ in failures)
    minutes = (max(t for _, _, t in failures) - min(t for _, _, t in failures)).total_seconds() / 60
    rows = reliability.sensors_failing_together(silver).collect()
    assert {(r.equipment_id, r.sensor_a, r.sensor_b): r.coincidences for r in rows} == pairs and len(rows) == len(pairs)
    for r in rows:
        assert (r.failures_a, r.failures_b) == (each[r.sensor_a], each[r.sensor_b])
        assert r.expected == pytest.approx(r.failures_a * r.failures_b * 20 / minutes)
        assert r.lift == pytest.approx(r.coincidences / r.expected)


def test_failures_of_one_second_and_none(spark):
    rows = [("a", 1, "E", "A", 10, START), ("b", 1, "E", "A", 11, START)]
    only = reliability.sensors_failing_together(spark.createDataFrame(rows, SILVER)).collect()
    assert [(r.coincidences, r.expected, r.lift) for r in only] == [(1, None, None)]
    assert [tuple(r) for r in reliability.failure_free_time(spark.createDataFrame(rows, SILVER)).collect()] == [("A", 0, 1, 1.0)]
    empty = spark.createDataFrame([], SILVER)
    assert reliability.sensors_failing_together(empty).collect() == reliability.failure_free_time(empty).collect() == []


def test_each_uncounted_failure_has_its_first_cause(spark):
    times = [f"2024-01-01 00:00:0{i}" for i in range(6)]
    lines = [line(t, "ERROR", 10) for t in times[:3]] + [line(times[3], "ERROR", 11, temp="broken")] * 2
    lines += [line(times[4], "WARNING", 10), line(times[5], "ERROR", "sensor[]"), "broken"]
    stored = [(f"2024-01-01T00:00:0{i}_10", level, 10, 1.0, 1.0, START) for i, level in ((0, "ERROR"), (1, "WARNING"))]
    got = completeness.uncounted_failures(
        log_lines(spark, {"log": lines}),
        spark.createDataFrame(stored, EVENT_SCHEMA),
        spark.createDataFrame([(10, 1)], "sensor_id long, equipment_id long"),
        spark.createDataFrame([(1, "PUMP", "G")], "equipment_id long, name string, group_name string"),
    )
    assert sorted((r.id[-4:], r.ts_utc.second, r.name, r.cause) for r in got.collect()) == [
        ("1_10", 1, "PUMP", "other_level_stored"),
        ("2_10", 2, "PUMP", "refused_file"),
        ("3_11", 3, None, "unreadable_reading"),
    ]


def test_months_fill_up_as_files_arrive(spark):
    def event(day, level="ERROR", arrived=None):
        return (level, dt.datetime.fromisoformat(day), arrived and dt.datetime.fromisoformat(arrived))

    schema = "type_msg string, ts_utc timestamp_ntz, arrived_at timestamp_ntz"
    stored = [event("2024-01-05"), event("2024-01-06", "WARNING"), event("2023-12-31")]
    inserted = [event("2024-01-31T23:59:59", arrived="2024-02-01T23:59:59"), event("2024-01-07", arrived="2024-01-07T01:00:00"), event("2024-01-08", arrived="2024-01-07T02:00:00")]
    inserted += [event("2024-02-01", arrived="2024-02-01T10:00:00"), event("2024-02-01", "WARNING", "2024-02-02T10:00:00")]
    rows = completeness.month_completeness(spark.createDataFrame(stored, schema), spark.createDataFrame(inserted, schema)).collect()
    assert sorted((r.month.month, r.arrived_on.isoformat(), r.failures_added, r.failures_known, r.share_known) for r in rows) == [
        (1, "2024-01-07", 2, 3, 0.75),
        (1, "2024-02-01", 1, 4, 1.0),
        (2, "2024-02-01", 1, 1, 1.0),
    ]
