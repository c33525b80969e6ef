"""How complete the failure counts are: failures that no report counts, and months that still grow."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigwatch.functions.logline import event_id
from rigwatch.operators.parsing import parse_pieces


def uncounted_failures(lines: DataFrame, bronze: DataFrame, sensors: DataFrame, equipment: DataFrame) -> DataFrame:
    """Failures that log ``lines`` report but ``bronze`` does not hold, with the cause.

    A line reports a failure if its level is ERROR and its time and sensor can
    be read, even if its readings cannot. The causes, first match first:

    * ``other_level_stored``: the same second and sensor is stored with another level;
    * ``refused_file``: the line is fine, but its file was refused for its levels;
    * ``unreadable_reading``: no line with the failure has both readings.
    """
    pieces = parse_pieces(lines.select("value")).where(F.col("level_field") == "ERROR")
    key = event_id(F.col("line_ts"), F.col("line_sensor_id"))
    reported = (
        pieces.select(key.alias("id"), F.col("line_sensor_id").alias("sensor_id"), F.col("line_ts").alias("ts_utc"), F.col("reason").isNull().alias("accepted"))
        .where(F.col("id").isNotNull())
        .groupBy("id", "sensor_id", "ts_utc").agg(F.max("accepted").alias("accepted"))
    )
    cause = (
        F.when(F.col("type_msg").isNotNull(), "other_level_stored")
        .when(F.col("accepted"), "refused_file")
        .otherwise("unreadable_reading")
    )
    missing = reported.join(bronze.select("id", "type_msg"), "id", "left").where(~F.col("type_msg").eqNullSafe("ERROR"))
    known = missing.withColumn("cause", cause).join(sensors.select("sensor_id", "equipment_id"), "sensor_id", "left")
    named = known.join(equipment.select("equipment_id", "name", "group_name"), "equipment_id", "left")
    return named.select("id", "sensor_id", "ts_utc", "equipment_id", "name", "group_name", "cause")


def month_completeness(stored: DataFrame, inserted: DataFrame) -> DataFrame:
    """How many of each month's failures were known at the end of each day on which more arrived.

    ``stored`` events were there before; ``inserted`` ones came with a log file at ``arrived_at``.
    """
    month = F.trunc(F.to_date("ts_utc"), "month").alias("month")
    failed = F.col("type_msg") == "ERROR"
    before = stored.where(failed).groupBy(month).agg(F.count(F.lit(1)).alias("before"))
    added = inserted.where(failed).groupBy(month, F.to_date("arrived_at").alias("arrived_on")).agg(F.count(F.lit(1)).alias("failures_added"))
    whole = Window.partitionBy("month")
    before_any = F.coalesce("before", F.lit(0))
    known = added.join(before, "month", "left").select(
        "month",
        "arrived_on",
        "failures_added",
        (F.sum("failures_added").over(whole.orderBy("arrived_on")) + before_any).alias("failures_known"),
        (F.sum("failures_added").over(whole) + before_any).alias("final"),
    )
    return known.withColumn("share_known", F.col("failures_known") / F.col("final")).drop("final")
