"""Silver and gold: failures with their equipment, and the failure summary.

Silver holds one row per failure (a bronze event whose level is exactly
ERROR) with the equipment it belongs to. Gold summarises silver with one row
per failing sensor: the equipment's failure total, the average total of the
failing equipment in its group, the sensor's failures and its ranks within
its equipment and within its group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigwatch.operators.ranking import rank_desc
from rigwatch.session import materialize

SILVER_COLUMNS = (
    "id",
    "equipment_id",
    "sensor_id",
    "name",
    "group_name",
    "type_msg",
    "temperature",
    "vibration",
    "ts_utc",
)
GOLD_COLUMNS = (
    "equipment_id",
    "name",
    "group_name",
    "total_failures",
    "avg_failures_per_asset",
    "sensor_id",
    "sensor_failures",
    "sensor_rank_by_equipment",
    "sensor_rank_by_equipment_group",
)
GOLD_KEY = ("group_name", "name", "equipment_id", "sensor_id")


def failures(bronze: DataFrame) -> DataFrame:
    """Bronze events whose level is exactly ERROR."""
    return bronze.where(F.col("type_msg") == "ERROR")


def enrich_failures(bronze: DataFrame, sensors: DataFrame, equipment: DataFrame) -> DataFrame:
    """Each failure with its sensor's equipment, name and group.

    Left joins keep every failure: an unknown sensor or equipment leaves the
    looked-up columns null instead of dropping the failure. The dimension
    tables are small, so Spark broadcasts them once their size is known; the
    failures are never shuffled by the (possibly hot) sensor id then.
    """
    fails = failures(bronze)
    assign = sensors.select("sensor_id", "equipment_id")
    equip = equipment.select("equipment_id", "name", "group_name")
    return fails.join(assign, "sensor_id", "left").join(equip, "equipment_id", "left").select(*SILVER_COLUMNS)


def unresolved(enriched: DataFrame) -> DataFrame:
    """Enriched failures missing their equipment, name or group."""
    return enriched.where(
        F.col("equipment_id").isNull() | F.col("name").isNull() | F.col("group_name").isNull()
    )


def unresolved_sensors(bronze: DataFrame, sensors: DataFrame, equipment: DataFrame) -> DataFrame:
    """Sensors with failures that do not resolve to an assignment and a
    complete equipment row. Checked per distinct failing sensor, which is far
    smaller than the failures themselves."""
    failing = failures(bronze).select("sensor_id").distinct()
    complete = sensors.select("sensor_id", "equipment_id").join(
        equipment.where(F.col("name").isNotNull() & F.col("group_name").isNotNull()).select("equipment_id"),
        "equipment_id",
        "inner",
    )
    return failing.join(complete, "sensor_id", "left_anti")


def resolved_or_nothing(
    enriched: DataFrame, bronze: DataFrame, sensors: DataFrame, equipment: DataFrame
) -> DataFrame:
    """All enriched failures when every failure resolves, otherwise none."""
    return enriched.where(~unresolved_sensors(bronze, sensors, equipment).exists())


def sensor_failures(silver: DataFrame) -> DataFrame:
    """Failures per (equipment, sensor), with the equipment's name and group.

    Name and group are functions of the equipment id in silver, so grouping
    by them as well returns the same groups without a ``first``.
    """
    return silver.groupBy("equipment_id", "name", "group_name", "sensor_id").agg(
        F.count(F.lit(1)).alias("sensor_failures")
    )


def sensor_failures_from_bronze(bronze: DataFrame, sensors: DataFrame, equipment: DataFrame) -> DataFrame:
    """What :func:`sensor_failures` gives for the silver table these inputs lead to.

    Failures are counted by sensor first, so that the lookups join one row per
    sensor and not one per failure. As in silver, there are none while any
    failure does not resolve.
    """
    counts = failures(bronze).groupBy("sensor_id").agg(F.count(F.lit(1)).alias("sensor_failures"))
    found = counts.join(sensors.select("sensor_id", "equipment_id"), "sensor_id", "left").join(
        equipment.select("equipment_id", "name", "group_name"), "equipment_id", "left"
    )
    found = materialize(found.select("equipment_id", "name", "group_name", "sensor_id", "sensor_failures"))
    return found.where(~unresolved(found).exists())


def failing_sensors_by_group(per_sensor: DataFrame) -> DataFrame:
    """Distinct failing sensors of each group, from per-sensor counts."""
    return per_sensor.groupBy("group_name").agg(F.count_distinct("sensor_id").cast("double").alias("approx_failing_sensors"))


def equipment_totals(per_sensor: DataFrame) -> DataFrame:
    """Failures per equipment, rolled up from the per-sensor counts."""
    return per_sensor.groupBy("equipment_id", "name", "group_name").agg(
        F.sum("sensor_failures").cast("bigint").alias("total_failures")
    )


def group_averages(totals: DataFrame) -> DataFrame:
    """Mean equipment total per group, over failing equipment only."""
    return totals.groupBy("group_name").agg(F.avg("total_failures").alias("avg_failures_per_asset"))


def with_group_average(totals: DataFrame) -> DataFrame:
    """Each equipment total with its group's average."""
    return totals.join(group_averages(totals), "group_name", "inner").select(
        "equipment_id", "name", "group_name", "total_failures", "avg_failures_per_asset"
    )


def gold_summary(silver: DataFrame) -> DataFrame:
    """The nine-column gold summary, one row per failing sensor.

    Silver is aggregated once, by sensor; everything else is computed on that
    small per-sensor table.
    """
    return gold_from_sensor_counts(sensor_failures(silver))


def gold_from_sensor_counts(per_sensor: DataFrame) -> DataFrame:
    """Gold from :func:`sensor_failures` output (one row per failing sensor).

    The per-sensor table feeds the totals, the averages and both ranks, so
    callers holding a large silver should materialise it first rather than
    let each branch re-aggregate silver.
    """
    totals = with_group_average(equipment_totals(per_sensor))
    ranked = rank_desc(per_sensor, ["equipment_id"], "sensor_failures", "sensor_rank_by_equipment")
    ranked = rank_desc(ranked, ["group_name"], "sensor_failures", "sensor_rank_by_equipment_group")
    return ranked.join(totals.drop("name", "group_name"), "equipment_id", "inner").select(*GOLD_COLUMNS)
