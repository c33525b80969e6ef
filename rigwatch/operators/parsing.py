"""Sensor-log parsing as native, whole-stage-codegen projections.

``parse_log_lines`` turns a DataFrame of raw lines (one row per line, with a
``value`` column) into events. Each line is checked against the rules below in
order and the first broken rule names its ``reason``; accepted lines have a
null reason. No line is dropped, so accepted plus rejected lines always equal
the input lines.

=================  ==========================================================
reason             rule that failed
=================  ==========================================================
blank              the stripped line is empty
bad_timestamp      no well-formed ``[yyyy-m-d( h:m:s)]`` at the start
bad_calendar       the timestamp names an instant that does not exist
too_few_fields     fewer than four tab-separated fields
bad_sensor         no ``[digits]`` within bigint range in the sensor field
bad_metrics        the metrics field does not have exactly one comma
bad_temperature    the first half's last token is not a usable number
vibration_err      the second half's last token is ``err`` in any case
bad_vibration      the second half's last token is missing or not a number
=================  ==========================================================

How the plan is shaped: every intermediate value (stripped line, fields,
tokens, numbers) is its own projected column, so each regular expression runs
once per line. The results leave through a one-row ``inline`` generator.
Filters on parsed columns (``reason IS NULL``, ``type_msg = 'ERROR'``) then
stay above the parse: Spark does not push a predicate on generated columns
below the generator, which would otherwise substitute the whole parse into
the predicate once per reference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigwatch.functions import logline as L

# Parse outcomes, in the order the rules are checked.
REASONS = (
    "blank",
    "bad_timestamp",
    "bad_calendar",
    "too_few_fields",
    "bad_sensor",
    "bad_metrics",
    "bad_temperature",
    "vibration_err",
    "bad_vibration",
)

# Parsed event columns plus the outcome.
PARSED_COLUMNS = ("id", "type_msg", "sensor_id", "temperature", "vibration", "ts_utc", "reason")

# Per-rule pieces, available whether or not the whole line is accepted.
PIECE_COLUMNS = (
    "stripped",
    "level_field",
    "sensor_field",
    "metrics_field",
    "line_ts",
    "line_sensor_id",
    "line_temperature",
    "line_vibration",
)


def parse_pieces(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """All pieces of every line plus the parsed event and ``reason``.

    Adds :data:`PIECE_COLUMNS` and :data:`PARSED_COLUMNS` to the input
    columns. ``line_ts`` and ``line_sensor_id`` are set whenever that part of
    the line is valid; ``line_temperature`` and ``line_vibration`` whenever the
    metrics field has exactly one comma and the token is a number. Event
    columns are set only on accepted lines.
    """
    keep = [c for c in lines.columns if c not in PARSED_COLUMNS and c not in PIECE_COLUMNS]
    s1 = lines.withColumn("_s", L.strip_ws(F.col(value_col)))
    s2 = s1.withColumns({"_ts_text": L.timestamp_text(F.col("_s")), "_parts": L.split_fields(F.col("_s"))})
    s3 = s2.withColumns(
        {
            "_ts": L.timestamp_from_text(F.col("_ts_text")),
            "_n": F.size("_parts"),
            "_level": F.get("_parts", 1),
            "_sensor_field": F.get("_parts", 2),
            "_metrics_field": F.get("_parts", 3),
            "_metrics": L.strip_ws(F.get("_parts", 3)),
        }
    )
    s4 = s3.withColumns(
        {
            "_sensor": L.sensor_id_from_field(F.col("_sensor_field")),
            "_halves": F.split(L.unwrap_metrics(F.col("_metrics")), ",", -1),
        }
    )
    s5 = s4.withColumns(
        {
            "_one_comma": F.size("_halves") == 2,
            "_t_tok": L.last_token(F.get("_halves", 0)),
            "_v_tok": L.last_token(F.get("_halves", 1)),
        }
    )
    s6 = s5.withColumns({"_temp": L.parse_number(F.col("_t_tok")), "_vib": L.parse_number(F.col("_v_tok"))})
    temp, vib = F.col("_temp"), F.col("_vib")
    reason = (
        F.when(F.col("_s") == "", "blank")
        .when(F.col("_ts_text") == "", "bad_timestamp")
        .when(F.col("_ts").isNull(), "bad_calendar")
        .when(F.col("_n") < 4, "too_few_fields")
        .when(F.col("_sensor").isNull(), "bad_sensor")
        .when(~F.col("_one_comma"), "bad_metrics")
        .when(temp.isNull() | ~L.fits_float(temp), "bad_temperature")
        .when(F.lower(F.col("_v_tok")) == "err", "vibration_err")
        .when(vib.isNull() | ~L.fits_float(vib), "bad_vibration")
    )
    s7 = s6.withColumn("_reason", reason)
    ok = F.col("_reason").isNull()
    full = F.col("_n") >= 4
    has_ts = F.col("_ts_text") != ""
    result = F.struct(
        F.col("_s").alias("stripped"),
        F.when(full, F.col("_level")).alias("level_field"),
        F.when(full, F.col("_sensor_field")).alias("sensor_field"),
        F.when(full, F.col("_metrics_field")).alias("metrics_field"),
        F.when(has_ts, F.col("_ts")).alias("line_ts"),
        F.when(full, F.col("_sensor")).alias("line_sensor_id"),
        F.when(full & F.col("_one_comma"), temp).alias("line_temperature"),
        F.when(full & F.col("_one_comma"), vib).alias("line_vibration"),
        F.when(ok, F.col("_level")).alias("type_msg"),
        F.when(ok, F.col("_sensor")).alias("sensor_id"),
        F.when(ok, temp).alias("temperature"),
        F.when(ok, vib).alias("vibration"),
        F.when(ok, F.col("_ts")).alias("ts_utc"),
        F.col("_reason").alias("reason"),
    )
    # The generator makes all its columns, wanted or not, so the key is made after it: only for those who read it.
    return s7.select(*keep, F.inline(F.array(result))).withColumn("id", L.event_id(F.col("ts_utc"), F.col("sensor_id")))


def parse_log_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the parsed event columns and the rejection ``reason`` to ``lines``.

    Added columns: ``id``, ``type_msg``, ``sensor_id``, ``temperature`` and
    ``vibration`` (doubles), ``ts_utc`` (timestamp_ntz) and ``reason``.
    Event columns are null on rejected lines. All other input columns pass
    through unchanged.
    """
    keep = [c for c in lines.columns if c not in PARSED_COLUMNS]
    return parse_pieces(lines, value_col).select(*keep, *PARSED_COLUMNS)


def accepted_lines(parsed: DataFrame) -> DataFrame:
    """Lines that parse into readings (reason is null)."""
    return parsed.where(F.col("reason").isNull())


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Lines that fail a rule, with the rule in ``reason``."""
    return parsed.where(F.col("reason").isNotNull())


def reason_counts(parsed: DataFrame) -> DataFrame:
    """Lines per file and outcome; outcome is the reason or 'accepted'."""
    outcome = F.coalesce(F.col("reason"), F.lit("accepted"))
    return parsed.groupBy("file_name", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("lines"))


def strip_line(lines: DataFrame) -> DataFrame:
    """``line_id`` and the line without outer whitespace."""
    return lines.select("line_id", L.strip_ws(F.col("value")).alias("stripped"))


def split_log_fields(lines: DataFrame) -> DataFrame:
    """``line_id``, ``level``, ``sensor_field`` and ``metrics`` of each line;
    all null when the stripped line has fewer than four tab fields."""
    pieces = parse_pieces(lines.select("line_id", "value"))
    return pieces.select(
        "line_id",
        F.col("level_field").alias("level"),
        "sensor_field",
        F.col("metrics_field").alias("metrics"),
    )


def extract_timestamp(lines: DataFrame) -> DataFrame:
    """``line_id`` and the bracketed event time (null when absent or impossible)."""
    return lines.select("line_id", L.extract_timestamp(L.strip_ws(F.col("value"))).alias("ts_utc"))


def extract_sensor_id(lines: DataFrame) -> DataFrame:
    """``line_id`` and the sensor number from the third tab field."""
    pieces = parse_pieces(lines.select("line_id", "value"))
    return pieces.select("line_id", F.col("line_sensor_id").alias("sensor_id"))


def extract_metrics(lines: DataFrame) -> DataFrame:
    """``line_id``, ``temperature`` and ``vibration`` read by position from the
    metrics field; null when the field lacks exactly one comma or a token is
    not a number."""
    pieces = parse_pieces(lines.select("line_id", "value"))
    return pieces.select(
        "line_id",
        F.col("line_temperature").alias("temperature"),
        F.col("line_vibration").alias("vibration"),
    )


def event_ids(lines: DataFrame) -> DataFrame:
    """``line_id`` and the natural event key, for lines with both a valid
    timestamp and a sensor number."""
    pieces = parse_pieces(lines.select("line_id", "value"))
    key = L.event_id(F.col("line_ts"), F.col("line_sensor_id"))
    return pieces.select("line_id", key.alias("id")).where(F.col("id").isNotNull())
