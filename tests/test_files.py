"""Raw-file readers: pattern selection and delivery shapes."""

import json
import os

import pytest

from rigwatch.operators.dimensions import scan_equipment_json, scan_sensors_csv
from rigwatch.operators.parsing import parse_log_lines
from rigwatch.sources import files


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(text)


def test_readers_select_by_pattern(spark, scratch):
    line = "[2024-03-04 05:06:07]\tERROR\tsensor[7]:\t(temperature\t1.5, vibration\t2.5)\n"
    _write(scratch, "equipment_failure_sensors_20240304_u1.txt", line * 2)
    _write(scratch, "equipment_failure_sensors_20240304_u1.txt.partial", line)
    _write(scratch, "equipment_20240101_00001.json", json.dumps([{"equipment_id": 1, "name": "P", "group_name": "G"}]))
    _write(scratch, "equipment_sensors_20240101_00001.csv", "sensor_id,equipment_id\n1,7\n1,8\n")
    logs = files.read_log_files(spark, scratch)
    assert logs.count() == 2
    assert {r.reason for r in parse_log_lines(logs).collect()} == {None}
    docs = scan_equipment_json(files.read_equipment_files(spark, scratch))
    assert [(r.equipment_id, r.name) for r in docs.collect()] == [(1, "P")]
    sensors = scan_sensors_csv(files.read_sensor_files(spark, scratch))
    assert sorted((r.line_no, r.equipment_id, r.sensor_id) for r in sensors.collect()) == [(2, 1, 7), (3, 1, 8)]


def test_no_match_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        files.read_log_files(spark, scratch)
