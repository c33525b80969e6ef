"""Named queries over a few deliveries, against rows worked out by hand."""

import datetime as dt
import tempfile

import pytest
from helpers import EVENT_SCHEMA, equipment_docs, line, log_lines, sensor_files

from rigwatch.plans import queries as q

JANUARY = "equipment_failure_sensors_20240101_u1.txt"
FEBRUARY = "equipment_failure_sensors_20240202_u1.txt"
REFUSED = "equipment_failure_sensors_20240203_u1.txt"
# Made-up deliveries: a rename, a regrouping without a value, two moves, and one refused delivery of each kind.
DOCS = [
    [{"equipment_id": 1, "name": "PUMP-A1", "group_name": "Gas"}, {"equipment_id": 2, "name": "PUMP-B1", "group_name": "Gas"}, {"equipment_id": 3, "name": "VALVE", "group_name": "Oil"}],
    [{"equipment_id": 2, "name": "RENAMED-B1", "group_name": None}],
    [{"equipment_id": 5, "name": None, "group_name": "Oil"}],
]
CSV = {
    "equipment_sensors_20240101_1.csv": ["1,10", "1,11", "2,20"],
    "equipment_sensors_20240105_1.csv": ["2,10", "9,20"],
    "equipment_sensors_20240106_1.csv": ["3,60", "3,60"],
}
LOG = {
    JANUARY: [
        line("2024-01-01 00:00:01", "ERROR", 10),
        line("2024-01-01 00:00:02", "ERROR", 10),
        "\t" + line("2024-01-01 00:00:03", "WARNING", 11) + " ",
        "broken",
        line("2024-02-03 00:00:01", "WARNING", 20),
        line("2024-02-03 00:00:01", "ERROR", 20),
    ],
    FEBRUARY: [line("2024-01-01 00:00:03", "ERROR", 11), line("2024-01-01 00:00:01", "ERROR", 10)],
    REFUSED: [line("2024-02-04 00:00:01", "INFO", 10), line("2024-02-04 00:00:02", "ERROR", 10)],
}
STORED = ("2023-12-01T00:00:00_10", "ERROR", 10, 1.0, 2.0, dt.datetime(2023, 12, 1))
FIRST, SECOND, THIRD, FOURTH = "2024-01-01T00:00:01_10", "2024-01-01T00:00:02_10", "2024-01-01T00:00:03_11", "2024-02-03T00:00:01_20"


@pytest.fixture(scope="module")
def folder(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = {
        "equipment_json": equipment_docs(spark, DOCS),
        "sensor_csv": sensor_files(spark, CSV),
        "failure_log": log_lines(spark, LOG),
        "event_store": spark.createDataFrame([STORED], EVENT_SCHEMA),
    }
    for name, table in tables.items():
        table.write.parquet(f"{root}/{name}.parquet")
    return root


SENSORS = "equipment_sensors_20240101_1.csv"
EQUIPMENT = "equipment_20240101_00001.json"


def test_report_is_labelled_and_ordered(spark, folder):
    report = q.relabel_columns(spark, folder)
    assert report.columns == list(q.REPORT_LABELS.values())
    assert [r["Sensor ID"] for r in report.collect()] == [10, 20]


def test_risk_covers_every_sensor_and_day(spark, folder):
    rows = q.predict_sensor_failures(spark, folder).collect()
    assert len({(r.sensor_id, r.day) for r in rows}) == len(rows) == 3 * 30
    assert all(0 <= r.risk <= 1 for r in rows)


def test_line_extractors(spark, folder):
    """The parts of the third line, which has blanks at both ends."""
    parts = {
        "strip_line": ("stripped", line("2024-01-01 00:00:03", "WARNING", 11)),
        "extract_timestamp": ("ts_utc", dt.datetime(2024, 1, 1, 0, 0, 3)),
        "extract_sensor_id": ("sensor_id", 11),
        "extract_metrics": ("temperature", 81.25),
        "event_id": ("id", THIRD),
    }
    for name, (column, expected) in parts.items():
        assert [r[column] for r in getattr(q, name)(spark, folder).where("line_id = 3").collect()] == [expected], name
