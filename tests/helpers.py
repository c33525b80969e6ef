"""Builders for small delivery tables used across tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

LOG_SCHEMA = "line_id bigint, file_name string, line_no bigint, arrived_at timestamp_ntz, value string"
DOC_SCHEMA = "doc_id bigint, file_name string, delivered_at timestamp_ntz, body string"
CSV_SCHEMA = "line_id bigint, file_name string, line_no bigint, line string"
EVENT_SCHEMA = "id string, type_msg string, sensor_id bigint, temperature float, vibration float, ts_utc timestamp_ntz"

T0 = dt.datetime(2024, 1, 1)


def log_lines(spark: SparkSession, files: dict[str, list[str]], start_id: int = 1) -> DataFrame:
    """Lines per file; files arrive one hour apart in the given order."""
    rows, line_id = [], start_id
    for i, (name, lines) in enumerate(files.items()):
        for n, value in enumerate(lines, start=1):
            rows.append((line_id, name, n, T0 + dt.timedelta(hours=i), value))
            line_id += 1
    return spark.createDataFrame(rows, LOG_SCHEMA)


def equipment_docs(spark: SparkSession, docs: list[list[dict]] | list[str]) -> DataFrame:
    rows = []
    for i, doc in enumerate(docs, start=1):
        body = doc if isinstance(doc, str) else json.dumps(doc)
        rows.append((i, f"equipment_2024010{i}_{i:05d}.json", T0 + dt.timedelta(days=i), body))
    return spark.createDataFrame(rows, DOC_SCHEMA)


def sensor_files(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    rows, line_id = [], 1
    for name, lines in files.items():
        for n, line in enumerate(["equipment_id,sensor_id", *lines], start=1):
            rows.append((line_id, name, n, line))
            line_id += 1
    return spark.createDataFrame(rows, CSV_SCHEMA)


def line(ts: str, level: str, sensor: int | str, temp: str = "81.25", vib: str = "-40.5") -> str:
    sensor_field = sensor if isinstance(sensor, str) else f"sensor[{sensor}]:"
    return f"[{ts}]\t{level}\t{sensor_field}\t(temperature\t{temp}, vibration\t{vib})"
