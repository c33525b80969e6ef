"""Corrections of stored layers, for what the insert-only loads leave as it is.

* :func:`salvage_refused_files` -- load the good events of log files that were
  refused for a few lines of unknown level.
* :func:`withdraw_log_files` -- leave the store as if some log files had never
  arrived.
* :func:`apply_dimension_changes` -- carry renamed equipment and moved sensors
  into stored failures.

A correction writes a new version of each table that it changes, which costs a
pass over that table. Each can run again, also after it was interrupted: it
then finishes what is missing and changes nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigwatch.functions.logline import event_id
from rigwatch.operators.parsing import accepted_lines, parse_log_lines
from rigwatch.plans import event_loads as ev
from rigwatch.plans import jobs, layers
from rigwatch.session import materialize, temporary_stages
from rigwatch.sources import store as S


def salvage_refused_files(store: S.LayerStore, log_lines: DataFrame) -> jobs.StageResult:
    """Load refused log files without the lines they were refused for.

    Those lines go to quarantine as ``bad_level``. The files run after all
    others, in order of arrival, by the rules of the normal load. The inserted
    events are also listed with their file in the table of salvaged events.
    """
    with temporary_stages(store.spark):
        files = ev.log_files_only(log_lines)
        accepted = accepted_lines(parse_log_lines(files))
        offending = materialize(ev.bad_level_lines(accepted).select("line_id", "file_name", "line_no", "value"))
        known = store.read(S.QUARANTINE_LINES).select("file_name", "line_id")
        rejected = offending.join(known, ["file_name", "line_id"], "left_anti").withColumn("reason", F.lit("bad_level"))
        store.append(S.project(rejected, S.QUARANTINE_LINES), S.QUARANTINE_LINES)

        refused = offending.select("file_name").distinct()
        # Only lines of refused files are parsed again; their names are few beside the lines.
        again = accepted_lines(parse_log_lines(files.join(F.broadcast(refused), "file_name", "left_semi")))
        kept = materialize(ev.first_run_events(again.where(F.col("type_msg").isin(*ev.LEVELS))))
        stored = store.read_for_dates(S.BRONZE_EVENTS, S.event_days(kept))
        inserts = materialize(S.project(ev.unseen(kept, stored), S.SALVAGED_EVENTS))
        # Listed first: an interrupted run then finds its events unstored and only lists them once.
        store.append(ev.unseen(inserts, store.read(S.SALVAGED_EVENTS)).select(*inserts.columns), S.SALVAGED_EVENTS)
        n = store.append(S.project(inserts, S.BRONZE_EVENTS), S.BRONZE_EVENTS)

        lines = log_lines.join(F.broadcast(refused), "file_name", "left_semi")
        counts = ev.run_row_counts(lines, inserts).withColumn("status", F.lit("loaded"))
        return jobs.report_runs(store, "bronze_salvage", "log", counts, n)


def withdraw_log_files(store: S.LayerStore, log_lines: DataFrame, withdrawn: Column) -> jobs.StageResult:
    """Take back the log files for which ``withdrawn``, a condition on ``file_name``, holds.

    ``log_lines`` holds all files, the withdrawn ones included. Only event keys
    that occur in withdrawn files are decided again, from the remaining files;
    rows stored before the store existed (its seed) never change. Silver and
    gold follow. The report row gives the rows removed as ``rows_in`` and the
    rows restored as ``rows_inserted``.
    """
    with temporary_stages(store.spark):
        event = [c for c in ev.BRONZE_COLUMNS if c != "id"]
        parsed = accepted_lines(parse_log_lines(ev.log_files_only(log_lines)))
        # Parsed once. The event key follows from time and sensor.
        parsed = materialize(parsed.select("file_name", "arrived_at", *event))
        accepted = parsed.withColumn("id", event_id(F.col("ts_utc"), F.col("sensor_id")))
        touched = materialize(accepted.where(withdrawn).select("id").distinct())
        rest = ev.loadable_lines(accepted.where(~withdrawn))
        due = ev.first_run_events(rest.join(touched, "id", "left_semi"))
        if S.BRONZE_EVENTS in store.seeds:
            due = ev.unseen(due, store.seeds[S.BRONZE_EVENTS])
        due = materialize(S.project(due, S.BRONZE_EVENTS))

        stored = store.read(S.BRONZE_EVENTS, seed=False)
        held = materialize(stored.join(touched, "id", "left_semi").select(*due.columns))
        removed, restored = materialize(held.exceptAll(due)), materialize(due.exceptAll(held))
        n_removed, n_restored = removed.count(), restored.count()
        # Silver loses its rows first and bronze changes next, so that an interrupted run can be repeated.
        silver = store.read(S.SILVER_FAILURES)
        if not silver.join(removed, "id", "left_semi").isEmpty():
            store.replace(ev.unseen(silver, removed), S.SILVER_FAILURES)
        if n_removed or n_restored:
            store.replace(ev.unseen(stored, removed).unionByName(restored), S.BRONZE_EVENTS)
        quarantined = store.read(S.QUARANTINE_LINES)
        if not quarantined.where(withdrawn).isEmpty():
            store.replace(quarantined.where(~withdrawn), S.QUARANTINE_LINES)
        result = jobs.report_stage(store, "bronze_withdrawal", n_removed, n_restored)
    jobs.load_silver_failures(store)
    jobs.build_gold_summary(store)
    return result


def _latest(records: DataFrame, key: str, values: list[str], order: list[str]) -> DataFrame:
    """The last value that is not null of each column, by key, as ``new_<column>``."""
    last = [F.max(F.when(F.col(v).isNotNull(), F.struct(*order, v)))[v].alias(f"new_{v}") for v in values]
    return records.groupBy(key).agg(*last)


def apply_dimension_changes(store: S.LayerStore, equipment: DataFrame, assignments: DataFrame) -> jobs.StageResult:
    """Give stored failures the latest equipment of their sensor, and its latest name and group.

    ``equipment`` and ``assignments`` are the records of the deliveries that were
    not refused. Moves to equipment that bronze does not have are skipped and
    listed in the table of skipped moves. Bronze keeps the first values, so
    failures loaded later need the correction again.
    """
    with temporary_stages(store.spark):
        known = store.read(S.BRONZE_EQUIPMENT)
        names = _latest(equipment, "equipment_id", ["name", "group_name"], ["delivered_at", "doc_id", "record_no"])
        current = known.join(names, "equipment_id", "left").select(
            "equipment_id", *[F.coalesce(f"new_{c}", c).alias(c) for c in ("name", "group_name")]
        )
        assigned = store.read(S.BRONZE_SENSORS)
        listed = assignments.where(F.col("equipment_id").isNotNull())
        moves = _latest(
            listed.join(known.select("equipment_id"), "equipment_id", "left_semi"),
            "sensor_id", ["equipment_id"], ["file_name", "line_no", "line_id"],
        )
        places = assigned.join(moves, "sensor_id", "left").select(
            "sensor_id", F.coalesce("new_equipment_id", "equipment_id").alias("equipment_id")
        )
        skipped = listed.join(known.select("equipment_id"), "equipment_id", "left_anti")
        store.replace(S.project(skipped, S.SKIPPED_MOVES), S.SKIPPED_MOVES)

        failures = store.read(S.SILVER_FAILURES).select(*ev.BRONZE_COLUMNS)
        corrected = layers.enrich_failures(failures, materialize(places), materialize(current))
        n = store.replace(S.project(corrected, S.SILVER_FAILURES), S.SILVER_FAILURES)
        result = jobs.report_stage(store, "silver_correction", n, n)
    jobs.build_gold_summary(store)
    return result
