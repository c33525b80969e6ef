"""Every parse rule, accepted and rejected, on lines built here."""

import datetime as dt
import math

import pytest
from helpers import log_lines

from rigwatch.operators.parsing import extract_metrics, parse_log_lines, split_log_fields, strip_line

BASE = "[2021-03-04 05:06:07]\tERROR\tsensor[12]:\t(temperature\t81.25, vibration\t-40.5)"
TS = dt.datetime(2021, 3, 4, 5, 6, 7)

# (line, expected reason, expected (id, temperature, vibration) when accepted)
CASES = [
    (BASE, None, ("2021-03-04T05:06:07_12", 81.25, -40.5)),
    ("\t " + BASE + " \t\r", None, ("2021-03-04T05:06:07_12", 81.25, -40.5)),
    ("\u3000" + BASE + "\u00a0", None, ("2021-03-04T05:06:07_12", 81.25, -40.5)),
    ("\u2003\u0085" + BASE + "\u2028", None, ("2021-03-04T05:06:07_12", 81.25, -40.5)),
    ("", "blank", None),
    (" \t\r ", "blank", None),
    ("[2021-03-04 05:06:07]\tERROR\tsensor[12]:", "too_few_fields", None),
    (BASE.replace("[2021-03-04 05:06:07]", "[2021/3/4T5:6:7]"), None, ("2021-03-04T05:06:07_12", 81.25, -40.5)),
    (BASE.replace("[2021-03-04 05:06:07]", "[2021-03/04 05:06:07]junk"), None, ("2021-03-04T05:06:07_12", 81.25, -40.5)),
    (BASE.replace("[2021-03-04 05:06:07]", "[2021/3/4]"), None, ("2021-03-04T00:00:00_12", 81.25, -40.5)),
    (BASE.replace("[2021-03-04 05:06:07]", "[2021-03-04 05:06]"), "bad_timestamp", None),
    (BASE.replace("[2021-03-04 05:06:07]", "[2021-03-04 05:06:07.5]"), "bad_timestamp", None),
    (BASE.replace("[2021-03-04 05:06:07]", "[21-03-04]"), "bad_timestamp", None),
    (BASE.replace("[2021-03-04 05:06:07]", "2021-03-04 05:06:07"), "bad_timestamp", None),
    (BASE.replace("[2021-03-04 05:06:07]", "[2021-02-30]"), "bad_calendar", None),
    (BASE.replace("[2021-03-04 05:06:07]", "[2021-03-04 24:00:00]"), "bad_calendar", None),
    (BASE.replace("[2021-03-04 05:06:07]", "[2021-03-04 05:06:60]"), "bad_calendar", None),
    (BASE.replace("[2021-03-04 05:06:07]", "[0000-01-01]"), "bad_calendar", None),
    (BASE.replace("sensor[12]:", "probe[0012]"), None, ("2021-03-04T05:06:07_12", 81.25, -40.5)),
    (BASE.replace("sensor[12]:", "sensor[]:"), "bad_sensor", None),
    (BASE.replace("sensor[12]:", "sensor[-1]:"), "bad_sensor", None),
    (BASE.replace("sensor[12]:", "sensor 12"), "bad_sensor", None),
    (BASE.replace("sensor[12]:", "sensor[99999999999999999999]:"), "bad_sensor", None),
    (BASE.replace("(temperature\t81.25, vibration\t-40.5)", "81.25, -40.5"), None, ("2021-03-04T05:06:07_12", 81.25, -40.5)),
    (BASE.replace("(temperature\t81.25, vibration\t-40.5)", "(vibration\t81.25, temperature\t-40.5)"), None, ("2021-03-04T05:06:07_12", 81.25, -40.5)),
    (BASE.replace("(temperature\t81.25, vibration\t-40.5)", "(temperature\t81.25, vibration\t-40.5"), None, ("2021-03-04T05:06:07_12", 81.25, -40.5)),
    (BASE.replace("(temperature\t81.25, vibration\t-40.5)", "temperature\t81.25, vibration\t-40.5)"), "bad_vibration", None),
    (BASE.replace("(temperature\t81.25, vibration\t-40.5)", "(temperature\t1e2, vibration\tnan)"), None, ("2021-03-04T05:06:07_12", 100.0, "nan")),
    (BASE.replace("(temperature\t81.25, vibration\t-40.5)", "(temperature\t81.25)"), "bad_metrics", None),
    (BASE.replace("(temperature\t81.25, vibration\t-40.5)", "(1, 2, 3)"), "bad_metrics", None),
    (BASE.replace("(temperature\t81.25, vibration\t-40.5)", "(temperature\terr, vibration\terr)"), "bad_temperature", None),
    (BASE.replace("(temperature\t81.25, vibration\t-40.5)", "(1.5f, 2)"), "bad_temperature", None),
    (BASE.replace("(temperature\t81.25, vibration\t-40.5)", "(, 2)"), "bad_temperature", None),
    (BASE.replace("(temperature\t81.25, vibration\t-40.5)", "(1e300, 2)"), "bad_temperature", None),
    (BASE.replace("(temperature\t81.25, vibration\t-40.5)", "(temperature\t81.25, vibration\tERR)"), "vibration_err", None),
    (BASE.replace("(temperature\t81.25, vibration\t-40.5)", "(81.25, )"), "bad_vibration", None),
    (BASE.replace("(temperature\t81.25, vibration\t-40.5)", "(81.25, 0x1p3)"), "bad_vibration", None),
    (BASE.replace("(temperature\t81.25, vibration\t-40.5)", "(-inf, +Infinity)"), None, ("2021-03-04T05:06:07_12", -math.inf, math.inf)),
]


@pytest.fixture(scope="module")
def parsed(spark):
    lines = log_lines(spark, {"equipment_failure_sensors_20210304_u1.txt": [c[0] for c in CASES]})
    return {r.line_no: r for r in parse_log_lines(lines).collect()}


@pytest.mark.parametrize("n", range(len(CASES)))
def test_rule(parsed, n):
    line, reason, event = CASES[n]
    row = parsed[n + 1]
    assert row.reason == reason, line
    if event is None:
        assert row.id is None and row.type_msg is None and row.ts_utc is None
    else:
        key, temp, vib = event
        assert row.id == key
        assert row.type_msg == "ERROR"
        assert row.sensor_id == 12
        assert row.temperature == temp
        assert (math.isnan(row.vibration) if vib == "nan" else row.vibration == vib)


def test_levels_are_verbatim(spark):
    lines = log_lines(spark, {"f.txt": [BASE.replace("ERROR", "error"), BASE.replace("ERROR", "INFO")]})
    rows = parse_log_lines(lines).orderBy("line_no").collect()
    assert [r.type_msg for r in rows] == ["error", "INFO"]
    assert all(r.reason is None for r in rows)


def test_accepted_plus_rejected_is_everything(parsed):
    assert len(parsed) == len(CASES)


def test_long_trailing_text_is_fast_and_ignored(spark):
    # Made-up junk after the closing bracket, thousands of characters long.
    junk = " ".join(["noise"] * 800)
    lines = log_lines(spark, {"f.txt": [BASE.replace("]\t", "] " + junk + "\t", 1)]})
    row = parse_log_lines(lines).collect()[0]
    assert row.reason is None and row.id == "2021-03-04T05:06:07_12"


def test_fields_are_split_at_the_first_three_tabs(spark):
    values = [" [t]\tERROR\tsensor[1]:\t(a\tb, c\td)\textra\t", "[t]\tERROR\tsensor[1]:", "[t]\t\t\t", "", "[t]\tERROR\t\tx"]
    lines = spark.createDataFrame([*enumerate(values)], "line_id long, value string")
    got = {r.line_id: tuple(r)[1:] for r in split_log_fields(lines).collect()}
    assert got == {0: ("ERROR", "sensor[1]:", "(a\tb, c\td)\textra"), 1: (None,) * 3, 2: (None,) * 3, 3: (None,) * 3, 4: ("ERROR", "", "x")}


def test_event_keys_are_made_only_for_those_who_read_them(spark):
    parsed = parse_log_lines(log_lines(spark, {"f.txt": [BASE]}))
    key = "concat("
    assert key in parsed._jdf.queryExecution().optimizedPlan().toString()
    assert key not in parsed.drop("id")._jdf.queryExecution().optimizedPlan().toString()


def test_closed_and_open_ends_are_stripped_alike(spark):
    # Made-up texts with and without brackets at their ends, and readings after other whitespace than tabs.
    values = ["[a)", "(a)", " [a)", "[a)\u00a0", "(a) \n", "[a]\t", "(", ""]
    lines = spark.createDataFrame([*enumerate(values)], "line_id long, value string")
    assert {r.line_id: r.stripped for r in strip_line(lines).collect()} == {n: v.strip() for n, v in enumerate(values)}

    metrics = ["(t\t1.5, v\t2)", "(t\t\u00a01.5, v\t2\u3000)", "(t 1.5\t, v\ta 2)", "(t\t1.5\u200b, v\t2\n)"]
    lines = spark.createDataFrame([(n, f"[x]\tERROR\ts\t{m}") for n, m in enumerate(metrics)], "line_id long, value string")
    got = {r.line_id: (r.temperature, r.vibration) for r in extract_metrics(lines).collect()}
    assert got == {0: (1.5, 2.0), 1: (1.5, 2.0), 2: (1.5, 2.0), 3: (None, 2.0)}
