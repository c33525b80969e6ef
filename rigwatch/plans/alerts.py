"""Alerts about hours in which an equipment fails far more often than usual.

The alerts that hold are not stored as such. Each update appends what it raised,
changed or withdrew, together with how far it had read silver. So a repeated
update changes nothing, and readers can follow the changes one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigwatch.plans.analyses import wall_seconds
from rigwatch.plans.jobs import count_failures
from rigwatch.session import materialize, temporary_stages
from rigwatch.sources import store as S

#: An hour needs so many failures, and more than so many times the usual number, which is the mean of the hours before.
LEAST_FAILURES = 3
TIMES_USUAL = 3
USUAL_HOURS = 168

ALERT_KEY = ["equipment_id", "hour_start"]
ALERT_COLUMNS = ["equipment_id", "name", "group_name", "hour_start", "n_failures", "usual_failures"]


def failure_alerts(hourly: DataFrame) -> DataFrame:
    """The alerts that hourly counts of failures give. Hours without a count have no failures."""
    hour = F.floor(wall_seconds(F.col("hour_start")) / 3600)
    before = Window.partitionBy("equipment_id").orderBy(hour).rangeBetween(-USUAL_HOURS, -1)
    usual = F.coalesce(F.sum("n_failures").over(before), F.lit(0)) / USUAL_HOURS
    found = hourly.withColumn("usual_failures", usual)
    return found.where((F.col("n_failures") >= LEAST_FAILURES) & (F.col("n_failures") > TIMES_USUAL * F.col("usual_failures"))).select(*ALERT_COLUMNS)


def current_alerts(store: S.LayerStore) -> DataFrame:
    """The alerts that hold after the last update."""
    latest = F.max_by(F.struct(*[c for c in ALERT_COLUMNS if c not in ALERT_KEY], "status"), "silver_write").alias("latest")
    alerts = store.read(S.ALERT_CHANGES).groupBy(*ALERT_KEY).agg(latest).select(*ALERT_KEY, "latest.*")
    return alerts.where(F.col("status") != "withdrawn").select(*ALERT_COLUMNS)


def update_alerts(store: S.LayerStore) -> None:
    """Take in what was written to silver since the last update, and append the changes of alerts.

    A failure affects its own hour and the hours after it, however late it
    arrives. Only those are judged again; after a correction of silver, all are.
    """
    last, since = store.last_write(S.SILVER_FAILURES), store.progress(S.ALERT_CHANGES, S.SILVER_FAILURES)
    if last == since:
        return
    with temporary_stages(store.spark):
        hourly, known = count_failures(store, S.HOURLY_FAILURES, "n_failures"), current_alerts(store)
        affected = counted = F.lit(True)
        if since and not store.replaced_between(S.SILVER_FAILURES, since, last):
            gained = store.read(S.SILVER_FAILURES, after=since, upto=last)
            earliest = F.lit(gained.agg(F.min("ts_utc").cast("string")).first()[0]).cast("timestamp_ntz")
            affected = F.col("hour_start") > earliest - F.expr("interval 1 hour")
            counted = F.col("hour_start") > earliest - F.expr(f"interval {USUAL_HOURS + 1} hours")
        found, known = failure_alerts(hourly.where(counted)).where(affected), known.where(affected)
        old, new = (df.select(*ALERT_KEY, F.struct(*ALERT_COLUMNS).alias(side)) for df, side in ((known, "old"), (found, "new")))
        status = F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "withdrawn").otherwise("changed")
        changes = old.join(new, ALERT_KEY, "full").where(~F.col("old").eqNullSafe(F.col("new")))
        changes = changes.select(F.coalesce("new", "old").alias("alert"), status.alias("status")).select("alert.*", "status", F.lit(last).alias("silver_write"))
        store.append(materialize(S.project(changes, S.ALERT_CHANGES)), S.ALERT_CHANGES, {S.SILVER_FAILURES: last})
