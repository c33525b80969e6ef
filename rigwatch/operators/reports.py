"""Reports over the gold summary and silver: the four questions the data answers.

1. How many failures were there? (:func:`total_failures`)
2. Which equipment failed most, overall and per group?
   (:func:`equipment_leaderboard`, :func:`top_equipment`,
   :func:`top_equipment_per_group`)
3. What is the average number of failures per asset in each group?
   (:func:`group_average_report`)
4. How do sensors rank within their equipment and group?
   (:func:`sensor_ranking_report`)

Ties are broken by the lowest equipment id so every report is deterministic.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def total_failures(per_sensor: DataFrame) -> DataFrame:
    """One row: the number of failures, from the per-sensor counts (0 when there are none)."""
    return per_sensor.agg(F.coalesce(F.sum("sensor_failures"), F.lit(0)).cast("bigint").alias("total_failures"))


def equipment_leaderboard(gold: DataFrame) -> DataFrame:
    """One row per failing equipment, most failures first, then lowest id."""
    return (
        gold.select("equipment_id", "name", "total_failures")
        .distinct()
        .orderBy(F.desc("total_failures"), F.asc("equipment_id"))
    )


def top_equipment(gold: DataFrame) -> DataFrame:
    """The equipment with the most failures (lowest id on a tie); none if gold is empty."""
    return equipment_leaderboard(gold).limit(1)


def top_equipment_per_group(gold: DataFrame) -> DataFrame:
    """Per group, the equipment with the most failures (lowest id on a tie).

    A plain aggregation (minimum of a sort struct) rather than a window, so
    each group is reduced map-side and no group is sorted in one task.
    """
    pick = F.min(F.struct(F.negative("total_failures").alias("neg"), "equipment_id", "name", "total_failures"))
    best = gold.groupBy("group_name").agg(pick.alias("_b"))
    return best.select(
        "group_name", F.col("_b.name").alias("name"), F.col("_b.total_failures").alias("total_failures")
    ).orderBy(F.desc("total_failures"), F.asc("group_name"))


def distinct_equipment_averages(gold: DataFrame) -> DataFrame:
    """Gold collapsed to one row per equipment with its group average."""
    return gold.select("equipment_id", "name", "group_name", "avg_failures_per_asset").distinct()


def group_average_report(gold: DataFrame) -> DataFrame:
    """Each failing equipment with its group average, lowest averages first."""
    return distinct_equipment_averages(gold).orderBy("avg_failures_per_asset", "equipment_id")


def sensor_ranking_report(gold: DataFrame) -> DataFrame:
    """Every failing sensor with its failures and both ranks, by equipment then rank."""
    return gold.select(
        "equipment_id",
        "name",
        "group_name",
        "sensor_id",
        "sensor_failures",
        "sensor_rank_by_equipment",
        "sensor_rank_by_equipment_group",
    ).orderBy("equipment_id", "sensor_rank_by_equipment", "sensor_id")


def relabel_columns(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Give report columns display labels."""
    return df.withColumnsRenamed(dict(labels))


def filter_by_patterns(df: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Keep rows where each non-empty pattern is found in its column's text.

    Patterns are Java regular expressions matched anywhere in the value,
    ignoring case (Unicode-aware). A null value never matches; an empty
    pattern keeps every row. Row order is preserved.
    """
    out = df
    for column, pattern in patterns.items():
        if pattern:
            text = F.col(column).cast("string")
            out = out.where(F.coalesce(text.rlike("(?iu)" + pattern), F.lit(False)))
    return out
