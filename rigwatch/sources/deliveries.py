"""The raw deliveries, as tables.

Inputs arrive as four tables in one folder, each stored as
``<folder>/<name>.parquet``:

``equipment_json``
    one row per equipment document: ``doc_id``, ``file_name``,
    ``delivered_at``, ``body`` (the whole JSON text).
``sensor_csv``
    one row per line of the sensor-assignment CSV files: ``line_id``,
    ``file_name``, ``line_no`` (1-based, line 1 is the header), ``line``.
``failure_log``
    one row per line of the sensor log files: ``line_id``, ``file_name``,
    ``line_no``, ``arrived_at``, ``value`` (the raw line).
``event_store``
    the bronze events stored before these deliveries.

Readers only name the columns they need, so Parquet prunes the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

EQUIPMENT_DOCS = "equipment_json"
SENSOR_LINES = "sensor_csv"
LOG_LINES = "failure_log"
STORED_EVENTS = "event_store"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One delivery table from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Deliveries:
    """Lazy DataFrames over the four input tables of one folder."""

    equipment_docs: DataFrame
    sensor_lines: DataFrame
    log_lines: DataFrame
    stored_events: DataFrame


def read_deliveries(spark: SparkSession, folder: str) -> Deliveries:
    """Open the four input tables in ``folder``; nothing is read yet."""
    return Deliveries(
        equipment_docs=read_table(spark, folder, EQUIPMENT_DOCS),
        sensor_lines=read_table(spark, folder, SENSOR_LINES),
        log_lines=read_table(spark, folder, LOG_LINES),
        stored_events=read_table(spark, folder, STORED_EVENTS),
    )
