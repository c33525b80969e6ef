"""Analyses of silver that time inspections: spells without failures, sensors that fail together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigwatch.plans.analyses import incidents, wall_seconds
from rigwatch.session import materialize

DAY = 86400
#: Failures at most this many seconds apart coincide.
COINCIDENCE = 600


def failure_free_time(silver: DataFrame) -> DataFrame:
    """The share of each group's equipment that runs a number of days without a new incident.

    A spell lasts from the end of an incident to the start of the equipment's
    next one. After the last incident it is open: it lasts at least until the
    latest failure of all. The share is the product-limit (Kaplan-Meier)
    estimate, which uses open spells for as long as they were observed.

    Spells of equal length are one row, and lengths are put in order within
    a day, so that no task sorts all spells of a group.
    """
    at = wall_seconds(F.col("started_at"))
    following = F.lead(at).over(Window.partitionBy("equipment_id").orderBy("started_at"))
    end = wall_seconds(silver.agg(F.max("ts_utc")).scalar())
    spells = incidents(silver).withColumn("next", following)
    length = F.coalesce("next", end) - wall_seconds(F.col("ended_at"))
    lengths = materialize(
        spells.select("group_name", length.alias("length"), F.col("next").isNotNull().cast("long").alias("finished"))
        .groupBy("group_name", "length").agg(F.count(F.lit(1)).alias("n"), F.sum("finished").alias("finished"))
        .withColumn("days", F.floor(F.col("length") / DAY))
    )

    longer = Window.partitionBy("group_name").orderBy(F.desc("days"))
    counts = lengths.groupBy("group_name", "days").agg(F.sum("n").alias("n"))
    days = counts.groupBy("group_name").agg(F.explode(F.sequence(F.lit(0).cast("long"), F.max("days"))).alias("days"))
    # spells that last at least so many days
    days = days.join(counts, ["group_name", "days"], "left").select("group_name", "days", F.sum(F.coalesce("n", F.lit(0))).over(longer).alias("n_spells"))
    days = materialize(days)

    shorter = Window.partitionBy("group_name", "days").orderBy("length").rowsBetween(Window.unboundedPreceding, -1)
    at_risk = F.col("n_spells") - F.coalesce(F.sum("n").over(shorter), F.lit(0))
    # a spell counts as ended from the first whole number of days that is not below its length
    factors = (
        lengths.join(days, ["group_name", "days"]).withColumn("kept", 1 - F.col("finished") / at_risk)
        .groupBy("group_name", F.ceil(F.col("length") / DAY).alias("days")).agg(F.product("kept").alias("kept"))
    )
    upto = Window.partitionBy("group_name").orderBy("days")
    share = F.product(F.coalesce("kept", F.lit(1.0))).over(upto)
    return days.join(factors, ["group_name", "days"], "left").select("group_name", "days", "n_spells", share.alias("share_without_failure"))


def sensors_failing_together(silver: DataFrame, within: int = COINCIDENCE) -> DataFrame:
    """Pairs of sensors of one equipment whose failures coincide, and how often chance would make them.

    Each failure meets only those of its own and the next time slot. Slots are
    just longer than ``within`` seconds, so none is missed, and they spread
    an equipment's failures over many tasks. ``expected`` is what failures
    spread evenly over the whole time would give, ``lift`` the ratio to it.
    """
    slot = F.floor(F.col("at") / (within + 1))
    failures = materialize(silver.select("equipment_id", "sensor_id", wall_seconds(F.col("ts_utc")).alias("at")))
    first = failures.select("equipment_id", F.col("sensor_id").alias("one"), F.col("at").alias("one_at"), F.explode(F.array(slot, slot + 1)).alias("slot"))
    second = failures.select("equipment_id", F.col("sensor_id").alias("other"), F.col("at").alias("other_at"), slot.alias("slot"))
    gap = F.col("other_at") - F.col("one_at")
    # of two failures in the same second, the one of the lower sensor counts as the first
    ordered = (F.col("one") != F.col("other")) & ((gap > 0) | ((gap == 0) & (F.col("one") < F.col("other"))))
    pairs = (
        first.join(second, ["equipment_id", "slot"]).where(ordered & (gap <= within))
        .groupBy("equipment_id", F.least("one", "other").alias("sensor_a"), F.greatest("one", "other").alias("sensor_b"))
        .agg(F.count(F.lit(1)).alias("coincidences"))
    )
    totals = failures.groupBy("equipment_id", "sensor_id").agg(F.count(F.lit(1)).alias("n"))
    for side in ("a", "b"):
        pairs = pairs.join(totals.select("equipment_id", F.col("sensor_id").alias(f"sensor_{side}"), F.col("n").alias(f"failures_{side}")), ["equipment_id", f"sensor_{side}"])
    seconds = failures.agg(F.max("at") - F.min("at")).scalar()
    chance = F.col("failures_a").cast("double") * F.col("failures_b") * (2 * within)
    found = pairs.withColumn("expected", F.try_divide(chance, seconds))
    columns = ["equipment_id", "sensor_a", "sensor_b", "failures_a", "failures_b", "coincidences", "expected"]
    return found.select(*columns, (F.col("coincidences") / F.col("expected")).alias("lift"))
