"""The load jobs: raw deliveries to bronze, bronze to silver, silver to gold.

Each job plans with the same functions the read-only queries use, checks what
it is about to write, and only then writes to a :class:`LayerStore`:

* :func:`load_bronze_equipment`, :func:`load_bronze_sensors` -- insert-only
  dimension loads; a delivery breaking a rule is refused whole and reported.
* :func:`load_bronze_events` -- parse the log files, quarantine rejected
  lines, refuse files with an unknown level, append unseen events;
  :func:`backfill_bronze_events` does the same with all files as one batch.
* :func:`load_silver_failures` -- append unseen failures with their
  equipment; refuse to write anything while a failure does not resolve.
* :func:`build_gold_summary` -- publish the gold snapshot from failure counts
  per sensor, to which each run adds the failures that silver gained.
* :func:`merge_event_files` -- merge the small files that many loads leave in
  bronze events.
* :func:`refresh_all` -- the five stages in order, stopping at the first one
  that raises.

Every job appends one report row per delivery (or one for the stage) and
removes its intermediate folders. Every job is idempotent: loads append only keys the store does not hold, so
re-running after a failure or a lost executor neither repeats nor loses rows.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigwatch.operators import quality as Q
from rigwatch.operators.parsing import parse_log_lines
from rigwatch.plans import event_loads as ev
from rigwatch.plans import layers
from rigwatch.plans.insert_only import InsertOnlyPlan
from rigwatch.plans.pipeline import plan_equipment_load, plan_sensor_load
from rigwatch.session import materialize, temporary_stages
from rigwatch.sources import store as S
from rigwatch.sources.deliveries import Deliveries


@dataclass
class StageResult:
    """What a stage did: the rows it inserted, and the deliveries it refused
    (``file_name``, read from the stored report)."""

    stage: str
    rows_inserted: int = 0
    skipped: bool = False
    refused: DataFrame | None = None


def report_runs(store: S.LayerStore, stage: str, kind: str, runs: DataFrame, n: int) -> StageResult:
    """Append one report row per delivery of a stage."""
    run_id = uuid.uuid4().hex
    rows = runs.withColumns({"stage": F.lit(stage), "kind": F.lit(kind), "run_id": F.lit(run_id)})
    store.append(S.project(rows, S.LOAD_REPORTS), S.LOAD_REPORTS)
    mine = store.read(S.LOAD_REPORTS).where((F.col("run_id") == run_id) & (F.col("status") != "loaded"))
    return StageResult(stage, n, refused=mine.select("file_name"))


def report_stage(store: S.LayerStore, stage: str, rows_in: int, n: int, status: str = "loaded") -> StageResult:
    """Append the single report row of a stage that has no deliveries."""
    row = store.spark.createDataFrame([(None, rows_in, n, status)], "file_name string, rows_in long, rows_inserted long, status string")
    return report_runs(store, stage, stage, row, n)


def _dimension_load(store: S.LayerStore, plan: InsertOnlyPlan, table: str, stage: str, kind: str) -> StageResult:
    """Store what a plan inserts: complete records, one per new key."""
    n = store.append(S.project(plan.inserted, table), table)
    status = F.when(F.col("accepted"), "loaded").otherwise(F.col("reason"))
    return report_runs(store, stage, kind, materialize(plan.runs.withColumn("status", status)), n)


def load_bronze_equipment(store: S.LayerStore, docs: DataFrame) -> StageResult:
    """Load equipment documents (in delivery order) into bronze equipment."""
    with temporary_stages(store.spark):
        plan = plan_equipment_load(docs, store.read(S.BRONZE_EQUIPMENT))
        return _dimension_load(store, plan, S.BRONZE_EQUIPMENT, "bronze_equipment", "equipment")


def load_bronze_sensors(store: S.LayerStore, lines: DataFrame) -> StageResult:
    """Load sensor-assignment CSV files (in name order) into bronze sensors."""
    with temporary_stages(store.spark):
        plan = plan_sensor_load(lines, store.read(S.BRONZE_SENSORS))
        return _dimension_load(store, plan, S.BRONZE_SENSORS, "bronze_sensors", "sensors")


def load_bronze_events(store: S.LayerStore, log_lines: DataFrame) -> StageResult:
    """Parse log files and append their unseen events to bronze, file by file.

    Only files matching the log name pattern are read. Rejected lines go to
    the quarantine table with their reason, once; a file with an accepted line
    of unknown level is refused whole.
    """
    return _load_events(store, log_lines, "bronze_events", ev.FIRST_RUN)


def backfill_bronze_events(store: S.LayerStore, log_lines: DataFrame) -> StageResult:
    """Append the unseen events of all log files as one batch.

    As :func:`load_bronze_events`, but the event kept for an id is chosen
    across all files by level and readings, whichever file came first.
    """
    return _load_events(store, log_lines, "bronze_backfill", ev.BEST_EVENT)


def _load_events(store: S.LayerStore, log_lines: DataFrame, stage: str, order: tuple[str, ...]) -> StageResult:
    lines = ev.log_files_only(log_lines)
    if lines.isEmpty():
        raise FileNotFoundError(f"no log file matches *{ev.LOG_NAME_PART}*{ev.LOG_NAME_SUFFIX}")
    with temporary_stages(store.spark):
        # One parse, written by outcome. Rejected lines keep their text and number, accepted ones
        # what they were parsed into; the event key follows from that.
        rejects = F.col("reason").isNotNull()
        raw = [F.when(rejects, F.col(c)).alias(c) for c in ("line_id", "line_no", "value")]
        event = [c for c in ev.BRONZE_COLUMNS if c != "id"]
        parsed = parse_log_lines(lines).select(*raw, "reason", rejects.cast("int").alias("rejected"), "file_name", "arrived_at", *event)
        parsed = materialize(parsed, "rejected")
        rejected = parsed.where("rejected = 1").select("line_id", "file_name", "line_no", "value", "reason")
        known = store.read(S.QUARANTINE_LINES).select("file_name", "line_id")
        store.append(materialize(rejected.join(known, ["file_name", "line_id"], "left_anti")), S.QUARANTINE_LINES)

        accepted = parsed.where("rejected = 0").select("file_name", "arrived_at", *event)
        # Only stored keys of the days this batch touches can collide with it.
        stored = store.read_for_dates(S.BRONZE_EVENTS, S.event_days(accepted))
        new = ev.to_bronze_types(ev.new_events_by_day(ev.loadable_lines(accepted), stored, order))
        # Checked where they will stay, before they count.
        inserts = store.prepare(new.select("file_name", *ev.BRONZE_COLUMNS, S.EVENT_DATE), S.BRONZE_EVENTS)
        Q.require_empty(Q.level_violations(inserts.rows), f"{stage}: level outside ERROR/WARNING")
        # the two that the id is made of
        Q.require_empty(Q.key_not_unique(inserts.rows, ["ts_utc", "sensor_id"]), f"{stage}: duplicate id")
        n = store.publish(inserts)

        refused = ev.bad_level_lines(accepted).select("file_name", F.lit(True).alias("_refused")).distinct()
        counts = ev.run_row_counts(parsed, inserts.rows).join(refused, "file_name", "left")
        return report_runs(store, stage, "log", counts.withColumn("status", F.when(F.col("_refused"), "bad_level").otherwise("loaded")), n)


def merge_event_files(store: S.LayerStore) -> StageResult:
    """Merge the small files of bronze events, day by day. No event is added, dropped or changed."""
    n = store.merge_files(S.BRONZE_EVENTS)
    return report_stage(store, "bronze_merge", n, 0)


def load_silver_failures(store: S.LayerStore) -> StageResult:
    """Append bronze failures not yet in silver, with their equipment.

    Reads what was written to bronze since the last load that succeeded; all
    of it if bronze was corrected since. Does nothing when bronze is empty.
    When new failures have no sensor
    assignment, or their equipment row is missing or incomplete, all of them
    are stored in the table of unresolved failures, silver stays as it is and
    :class:`CheckFailed` is raised. A load that succeeds empties that table.
    """
    last, since = store.last_write(S.BRONZE_EVENTS), store.progress(S.SILVER_FAILURES, S.BRONZE_EVENTS)
    bronze = store.read(S.BRONZE_EVENTS, after=since, upto=last)
    if not since and bronze.isEmpty():
        return StageResult("silver", skipped=True)
    with temporary_stages(store.spark):
        # Checked where they will stay, before they count.
        inserts = store.prepare(S.project(new_failures(store, layers.failures(bronze)), S.SILVER_FAILURES), S.SILVER_FAILURES)
        missing = S.project(layers.unresolved(inserts.rows), S.SILVER_UNRESOLVED)
        if not (missing.isEmpty() and store.read(S.SILVER_UNRESOLVED).isEmpty()):
            store.replace(missing, S.SILVER_UNRESOLVED)
        Q.require_empty(missing, "silver: unresolved failures")
        n = store.publish(inserts, {S.BRONZE_EVENTS: last} if last > since else None)
        return report_stage(store, "silver", n, n)


def new_failures(store: S.LayerStore, failures: DataFrame) -> DataFrame:
    """The failures that silver does not hold, with their equipment. Of silver, only their days are read."""
    stored = store.read_for_dates(S.SILVER_FAILURES, S.event_days(failures)) if store.holds(S.SILVER_FAILURES) else store.empty(S.SILVER_FAILURES)
    return layers.enrich_failures(ev.unseen(failures, stored), store.read(S.BRONZE_SENSORS), store.read(S.BRONZE_EQUIPMENT))


def count_failures(store: S.LayerStore, table: str, total: str) -> DataFrame:
    """Bring a table that counts silver failures by its other columns up to date, and return it.

    These are columns of silver or ``hour_start``, the clock hour of the failure. Failures written since the last count are added to it. After a correction of
    silver, all are counted again.
    """
    last, since = store.last_write(S.SILVER_FAILURES), store.progress(table, S.SILVER_FAILURES)
    if last > since:
        keys = [c for c in S.columns(table) if c != total]
        hour = F.to_date("ts_utc").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour("ts_utc"))
        counts = store.read(S.SILVER_FAILURES, after=since, upto=last).withColumn("hour_start", hour)
        counts = counts.groupBy(*keys).agg(F.count(F.lit(1)).alias(total))
        if not store.replaced_between(S.SILVER_FAILURES, since, last):
            counts = counts.unionByName(store.read(table)).groupBy(*keys).agg(F.sum(total).alias(total))
        store.replace(S.project(counts, table), table, {S.SILVER_FAILURES: last})
    return store.read(table)


def build_gold_summary(store: S.LayerStore) -> StageResult:
    """Count the failures that silver gained, and publish the gold snapshot whole."""
    with temporary_stages(store.spark):
        per_sensor = count_failures(store, S.SENSOR_COUNTS, "sensor_failures")
        gold = materialize(layers.gold_from_sensor_counts(per_sensor))
        Q.require_empty(Q.key_not_unique(gold, list(layers.GOLD_KEY)), "gold: key not unique")
        n = store.replace(gold, S.GOLD_SUMMARY)
        return report_stage(store, "gold", n, n)


def refresh_all(store: S.LayerStore, deliveries: Deliveries) -> list[StageResult]:
    """Run every stage in order.

    A stage that raises stops the run; the report table names it, and the
    later stages keep their previous contents.
    """
    stages = {
        "bronze_equipment": lambda: load_bronze_equipment(store, deliveries.equipment_docs),
        "bronze_sensors": lambda: load_bronze_sensors(store, deliveries.sensor_lines),
        "bronze_events": lambda: load_bronze_events(store, deliveries.log_lines),
        "silver": lambda: load_silver_failures(store),
        "gold": lambda: build_gold_summary(store),
    }
    results = []
    for stage, run in stages.items():
        try:
            results.append(run())
        except Exception as error:
            report_stage(store, stage, 0, 0, f"failed: {error}"[:500])
            raise
    return results
