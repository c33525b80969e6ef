"""Raw delivery files read into the delivery-table shapes.

The loads work on tables of documents and lines (see
:mod:`rigwatch.sources.deliveries`). When the deliveries are still plain files
in a folder, these readers produce the same shapes:

* :func:`read_log_files` -- log lines from ``*equipment_failure_sensors*.txt``;
* :func:`read_equipment_files` -- one row per JSON document;
* :func:`read_sensor_files` -- CSV lines with their line numbers.

Files are selected by a glob on the file name only (non-recursive), with the
file's modification time standing for its arrival. Several matching files
are all read; no match is an error, never an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_PATTERN = "*equipment_failure_sensors*.txt"
EQUIPMENT_PATTERN = "*equipment*.json"
SENSOR_PATTERN = "*equipment_sensors*.csv"


def _require_files(df: DataFrame, folder: str, pattern: str, exactly_one: bool) -> DataFrame:
    found = df.inputFiles()
    if not found:
        raise FileNotFoundError(f"no file matches {pattern} in {folder}")
    if exactly_one and len(found) != 1:
        raise ValueError(f"{len(found)} files match {pattern} in {folder}; expected exactly one")
    return df


def read_log_files(
    spark: SparkSession, folder: str, pattern: str = LOG_PATTERN, exactly_one: bool = False
) -> DataFrame:
    """Log lines: ``line_id``, ``file_name``, ``line_no``, ``arrived_at``, ``value``.

    The text source splits large files across tasks, so lines carry a unique
    ``line_id`` but no line number (``line_no`` is null).
    """
    raw = spark.read.option("pathGlobFilter", pattern).text(folder)
    raw = _require_files(raw, folder, pattern, exactly_one)
    return raw.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrived_at"),
        F.col("value"),
    )


def read_equipment_files(spark: SparkSession, folder: str, pattern: str = EQUIPMENT_PATTERN) -> DataFrame:
    """Equipment documents: ``doc_id``, ``file_name``, ``delivered_at``, ``body``."""
    raw = spark.read.option("pathGlobFilter", pattern).text(folder, wholetext=True)
    raw = _require_files(raw, folder, pattern, False)
    name = F.col("_metadata.file_name")
    return raw.select(
        F.xxhash64(name).alias("doc_id"),
        name.alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("delivered_at"),
        F.col("value").alias("body"),
    )


def read_sensor_files(spark: SparkSession, folder: str, pattern: str = SENSOR_PATTERN) -> DataFrame:
    """Sensor-assignment CSV lines: ``line_id``, ``file_name``, ``line_no``, ``line``.

    Assignment files are small, so each is read whole and split into numbered
    lines (a trailing newline does not make an extra line).
    """
    raw = spark.read.option("pathGlobFilter", pattern).text(folder, wholetext=True)
    raw = _require_files(raw, folder, pattern, False)
    text = F.regexp_replace(F.col("value"), r"\r?\n$", "")
    lines = raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.posexplode(F.split(text, r"\r?\n", -1)).alias("_pos", "line"),
    )
    return lines.select(
        F.xxhash64("file_name", "_pos").alias("line_id"),
        "file_name",
        (F.col("_pos") + 1).cast("bigint").alias("line_no"),
        "line",
    )
