"""Named queries over a folder of raw deliveries.

Every function takes ``(spark, folder)``, reads the delivery tables in
``folder`` (see :mod:`rigwatch.sources.deliveries`) and returns a DataFrame.
The loads run their jobs on a new store below the shared checkpoint folder and
return what is stored then; all others write no layer. Each can be run,
inspected and tested on its own.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.operators import parsing as P
from rigwatch.operators import quality as Q
from rigwatch.operators import reports as R
from rigwatch.operators.dimensions import scan_equipment_json as _scan_equipment
from rigwatch.operators.dimensions import scan_sensors_csv as _scan_sensors
from rigwatch.operators.sequencing import sequence
from rigwatch.plans import event_loads as ev
from rigwatch.plans import completeness, corrections, jobs, layers, reliability
from rigwatch.plans.pipeline import Refinement
from rigwatch.plans.risk import failure_risk
from rigwatch.session import materialize, scratch_path, temporary_stages
from rigwatch.sources import store as S
from rigwatch.sources.deliveries import Deliveries, read_deliveries

log = logging.getLogger(__name__)

# Labels of the sensor ranking report, and patterns of its page's filter boxes.
REPORT_LABELS = {
    "equipment_id": "Equipment ID",
    "name": "Equipment",
    "group_name": "Group",
    "sensor_id": "Sensor ID",
    "sensor_failures": "Failures",
    "sensor_rank_by_equipment": "Rank in equipment",
    "sensor_rank_by_equipment_group": "Rank in group",
}
REPORT_FILTER = {"group_name": "^(gas|water|power)", "name": "-[a-z][0-9]"}

# Days whose failures are predicted.
RISK_DAYS = (dt.date(2024, 6, 1), dt.date(2024, 6, 30))


def _refine(spark: SparkSession, folder: str) -> Refinement:
    return Refinement.from_folder(spark, folder)


# -- parsing the log ---------------------------------------------------------


def parse_failure_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every log line parsed into an event, or the first rule it breaks."""
    parsed = _refine(spark, folder).parsed_lines
    return parsed.select("line_id", "file_name", *P.PARSED_COLUMNS)


def valid_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that parse into readings; repeats stay."""
    parsed = P.accepted_lines(_refine(spark, folder).parsed_lines)
    return parsed.select("line_id", "id", "type_msg", "sensor_id", "temperature", "vibration", "ts_utc")


def rejected_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that fail to parse, with the raw text and the broken rule."""
    parsed = P.rejected_lines(_refine(spark, folder).parsed_lines)
    return parsed.select("line_id", "file_name", "line_no", "value", "reason")


def parse_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per file and parse outcome."""
    return P.reason_counts(_refine(spark, folder).parsed_lines)


def strip_line(spark: SparkSession, folder: str) -> DataFrame:
    return P.strip_line(read_deliveries(spark, folder).log_lines)


def extract_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    return P.extract_timestamp(read_deliveries(spark, folder).log_lines)


def split_log_fields(spark: SparkSession, folder: str) -> DataFrame:
    return P.split_log_fields(read_deliveries(spark, folder).log_lines)


def extract_sensor_id(spark: SparkSession, folder: str) -> DataFrame:
    return P.extract_sensor_id(read_deliveries(spark, folder).log_lines)


def extract_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return P.extract_metrics(read_deliveries(spark, folder).log_lines)


def event_id(spark: SparkSession, folder: str) -> DataFrame:
    return P.event_ids(read_deliveries(spark, folder).log_lines)


def project_to_bronze_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted readings with the readings narrowed to 4-byte floats."""
    acc = ev.to_bronze_types(P.accepted_lines(_refine(spark, folder).parsed_lines))
    return acc.select("line_id", "id", "type_msg", "sensor_id", "temperature", "vibration", "ts_utc")


def filter_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted lines whose level is exactly ERROR."""
    acc = P.accepted_lines(_refine(spark, folder).parsed_lines)
    return layers.failures(acc).select("line_id", "id", "sensor_id", "temperature", "vibration", "ts_utc")


def scan_log_by_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the files matching the log name pattern; no match is an error."""
    lines = _refine(spark, folder).run_lines.select("line_id", "file_name", "line_no", "value")
    if lines.isEmpty():
        raise FileNotFoundError(
            f"no input file matches *{ev.LOG_NAME_PART}*{ev.LOG_NAME_SUFFIX} in {folder}"
        )
    return lines


# -- per-file event handling ---------------------------------------------------


def dedupe_events(spark: SparkSession, folder: str) -> DataFrame:
    """One kept event per file and id."""
    kept = ev.dedupe_per_file(_refine(spark, folder).run_accepted)
    return kept.select("file_name", "id", "type_msg", "sensor_id", "temperature", "vibration", "ts_utc")


def unseen_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's kept events whose id is not stored yet."""
    refine = _refine(spark, folder)
    kept = ev.dedupe_per_file(refine.run_accepted)
    return ev.unseen(kept, refine.d.stored_events).select(
        "file_name", "id", "type_msg", "sensor_id", "temperature", "vibration", "ts_utc"
    )


def event_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Ids with both levels inside one log file."""
    return ev.key_conflicts(_refine(spark, folder).run_accepted)


def shadowed_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Failures never stored because their id is stored as a warning."""
    refine = _refine(spark, folder)
    return ev.shadowed_failures(refine.run_accepted, refine.d.stored_events)


def approx_distinct_log_events(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct event ids in the log."""
    acc = _refine(spark, folder).run_accepted
    return acc.agg(F.approx_count_distinct("id", 0.01).cast("double").alias("approx_events"))


# -- bronze loads ------------------------------------------------------------------


def _new_store(spark: SparkSession, folder: str) -> tuple[S.LayerStore, Deliveries]:
    """A store of its own below the shared checkpoint folder, whose bronze
    events start with those stored before the deliveries."""
    d = read_deliveries(spark, folder)
    return S.LayerStore(spark, scratch_path(spark, "store"), seeds={S.BRONZE_EVENTS: d.stored_events}), d


def load_bronze_equipment(spark: SparkSession, folder: str) -> DataFrame:
    """Load every equipment document and return the stored bronze table."""
    store, d = _new_store(spark, folder)
    jobs.load_bronze_equipment(store, d.equipment_docs)
    return store.read(S.BRONZE_EQUIPMENT)


def load_bronze_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Load every sensor file and return the stored bronze table."""
    store, d = _new_store(spark, folder)
    jobs.load_bronze_sensors(store, d.sensor_lines)
    return store.read(S.BRONZE_SENSORS)


def load_bronze_events(spark: SparkSession, folder: str) -> DataFrame:
    """Load the log file by file and return the events it added to bronze."""
    store, d = _new_store(spark, folder)
    jobs.load_bronze_events(store, d.log_lines)
    return store.read(S.BRONZE_EVENTS, seed=False)


def quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The rejected lines in quarantine after the log was loaded twice."""
    store, d = _new_store(spark, folder)
    jobs.load_bronze_events(store, d.log_lines)
    jobs.load_bronze_events(store, d.log_lines)
    return store.read(S.QUARANTINE_LINES)


def backfill_bronze_events(spark: SparkSession, folder: str) -> DataFrame:
    """Load all log files as one batch and return the events it added to bronze."""
    store, d = _new_store(spark, folder)
    jobs.backfill_bronze_events(store, d.log_lines)
    return store.read(S.BRONZE_EVENTS, seed=False)


def compact_event_store(spark: SparkSession, folder: str) -> DataFrame:
    """Load the log next to the events stored earlier, merge the table's files, and
    return each day's events and files before and after."""
    d = read_deliveries(spark, folder)
    store = S.LayerStore(spark, scratch_path(spark, "store"))
    store.append(d.stored_events.select(*ev.BRONZE_COLUMNS), S.BRONZE_EVENTS)
    jobs.load_bronze_events(store, d.log_lines)
    before = store.files(S.BRONZE_EVENTS)
    jobs.merge_event_files(store)
    days = store.read(S.BRONZE_EVENTS).groupBy(F.to_date("ts_utc").alias("day")).agg(F.count(F.lit(1)).alias("n_events"))
    for label, files in (("files_before", before), ("files_after", store.files(S.BRONZE_EVENTS))):
        days = days.join(files.groupBy(F.col(S.EVENT_DATE).alias("day")).agg(F.count(F.lit(1)).alias(label)), "day")
    return days


def inserted_dimension_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every row the equipment documents and sensor files inserted, with its delivery."""
    refine = _refine(spark, folder)
    equipment = refine.equipment_load.inserted.select(
        F.lit("equipment").alias("kind"), "file_name", F.col("equipment_id").alias("key_id"), "name", "group_name",
        F.lit(None).cast("long").alias("assigned_equipment_id"),
    )
    sensors = refine.sensor_load.inserted.select(
        F.lit("sensors").alias("kind"), "file_name", F.col("sensor_id").alias("key_id"), F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("string").alias("group_name"), F.col("equipment_id").alias("assigned_equipment_id"),
    )
    return equipment.unionByName(sensors)


def load_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 50 inserted rows per log run, smallest ids first."""
    return ev.preview_per_run(_refine(spark, folder).inserted)


def load_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows received and inserted by every run of the three bronze loads."""
    refine = _refine(spark, folder)
    logs = ev.run_row_counts(refine.run_lines, refine.inserted).withColumn("kind", F.lit("log"))
    equip = refine.equipment_load.runs.withColumn("kind", F.lit("equipment"))
    sens = refine.sensor_load.runs.withColumn("kind", F.lit("sensors"))
    cols = ["kind", "file_name", "rows_in", "rows_inserted"]
    return equip.select(*cols).unionByName(sens.select(*cols)).unionByName(logs.select(*cols))


def rejected_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries a load refused whole, with the reason."""
    refine = _refine(spark, folder)
    equip = refine.equipment_load.runs.where(~F.col("accepted")).select(
        F.lit("equipment").alias("kind"), "file_name", "reason"
    )
    sens = refine.sensor_load.runs.where(~F.col("accepted")).select(
        F.lit("sensors").alias("kind"), "file_name", "reason"
    )
    logs = ev.rejected_log_files(refine.run_accepted).select(
        F.lit("log").alias("kind"), "file_name", F.lit("bad_level").alias("reason")
    )
    return equip.unionByName(sens).unionByName(logs)


def ignored_dimension_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Renames, regroupings and sensor moves the insert-only loads ignore."""
    refine = _refine(spark, folder)
    equip = refine.equipment_load.changes.withColumn("kind", F.lit("equipment"))
    sens = refine.sensor_load.changes.withColumn("kind", F.lit("sensor"))
    cols = ["kind", "file_name", "key_id", "field", "stored", "incoming"]
    return equip.select(*cols).unionByName(sens.select(*cols))


# -- dimension readers and checks ----------------------------------------------------


def scan_equipment_json(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_deliveries(spark, folder).equipment_docs.select("doc_id", "body")
    return _scan_equipment(docs).select("doc_id", "record_no", "equipment_id", "name", "group_name")


def scan_sensors_csv(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_deliveries(spark, folder).sensor_lines.select("line_id", "file_name", "line_no", "line")
    return _scan_sensors(lines).select("line_id", "file_name", "line_no", "equipment_id", "sensor_id")


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension records missing a required value."""
    d = read_deliveries(spark, folder)
    equip = _scan_equipment(d.equipment_docs.select("doc_id", "file_name", "body"))
    equip = Q.null_violations(
        equip.withColumn("item_no", F.col("record_no")),
        ["equipment_id", "name", "group_name"],
        ["file_name", "item_no"],
    ).withColumn("source", F.lit("equipment"))
    sens = _scan_sensors(d.sensor_lines.select("file_name", "line_no", "line"))
    sens = Q.null_violations(
        sens.withColumn("item_no", F.col("line_no")), ["equipment_id", "sensor_id"], ["file_name", "item_no"]
    ).withColumn("source", F.lit("sensors"))
    cols = ["source", "file_name", "item_no", "column_name"]
    return equip.select(*cols).unionByName(sens.select(*cols))


def check_unique_key(spark: SparkSession, folder: str) -> DataFrame:
    """Keys repeated within one dimension delivery."""
    d = read_deliveries(spark, folder)
    equip = _scan_equipment(d.equipment_docs.select("doc_id", "file_name", "body"))
    equip = Q.duplicate_keys(equip, ["file_name"], "equipment_id").withColumn("source", F.lit("equipment"))
    sens = _scan_sensors(d.sensor_lines.select("file_name", "line_no", "line"))
    sens = Q.duplicate_keys(sens, ["file_name"], "sensor_id").withColumn("source", F.lit("sensors"))
    cols = ["source", "file_name", "key_value", "n"]
    return equip.select(*cols).unionByName(sens.select(*cols))


def check_level_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted lines of log files whose level is outside ERROR/WARNING."""
    bad = Q.level_violations(_refine(spark, folder).run_accepted)
    return bad.select("line_id", "file_name", "type_msg")


# -- silver ---------------------------------------------------------------------------


def enrich_failures(spark: SparkSession, folder: str) -> DataFrame:
    return _refine(spark, folder).enriched


def check_orphan_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Failures that do not resolve to an assignment and an equipment row."""
    return layers.unresolved(_refine(spark, folder).enriched).select("id", "sensor_id", "equipment_id")


def unregistered_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors with bronze events but no equipment assignment."""
    refine = _refine(spark, folder)
    orphans = refine.bronze.join(refine.sensor_load.final.select("sensor_id"), "sensor_id", "left_anti")
    return orphans.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("type_msg") == "ERROR").alias("n_failures"),
    )


def _refreshed(spark: SparkSession, folder: str) -> S.LayerStore:
    """A new store after all stages. A failed check stops them; the store's report names the stage."""
    store, d = _new_store(spark, folder)
    try:
        jobs.refresh_all(store, d)
    except Q.CheckFailed as error:
        log.warning("refresh stopped: %s", error)
    return store


def load_silver_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Load bronze, then silver, and return the stored silver table; empty if a failure is unresolved."""
    store, d = _new_store(spark, folder)
    jobs.load_bronze_equipment(store, d.equipment_docs)
    jobs.load_bronze_sensors(store, d.sensor_lines)
    jobs.load_bronze_events(store, d.log_lines)
    try:
        jobs.load_silver_failures(store)
    except Q.CheckFailed as error:
        log.warning("silver not loaded: %s", error)
    return store.read(S.SILVER_FAILURES)


def total_failures(spark: SparkSession, folder: str) -> DataFrame:
    return R.total_failures(_refine(spark, folder).sensor_counts)


def approx_failing_sensors_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Failing sensors per group; silver shrinks to one row per sensor first, so the count is exact."""
    return layers.failing_sensors_by_group(_refine(spark, folder).sensor_counts)


# -- gold -------------------------------------------------------------------------------


def failures_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    per_sensor = _refine(spark, folder).sensor_counts
    return per_sensor.select("equipment_id", "sensor_id", "sensor_failures", "group_name")


def failures_by_equipment(spark: SparkSession, folder: str) -> DataFrame:
    return layers.equipment_totals(_refine(spark, folder).sensor_counts)


def avg_failures_by_group(spark: SparkSession, folder: str) -> DataFrame:
    return layers.group_averages(layers.equipment_totals(_refine(spark, folder).sensor_counts))


def attach_group_average(spark: SparkSession, folder: str) -> DataFrame:
    return layers.with_group_average(layers.equipment_totals(_refine(spark, folder).sensor_counts))


def rank_sensors_in_equipment(spark: SparkSession, folder: str) -> DataFrame:
    gold = _refine(spark, folder).gold
    return gold.select("equipment_id", "sensor_id", "sensor_failures", "sensor_rank_by_equipment")


def rank_sensors_in_group(spark: SparkSession, folder: str) -> DataFrame:
    gold = _refine(spark, folder).gold
    return gold.select("group_name", "equipment_id", "sensor_id", "sensor_failures", "sensor_rank_by_equipment_group")


def build_gold_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Load all layers and return the stored gold table."""
    return _refreshed(spark, folder).read(S.GOLD_SUMMARY)


def refresh_all(spark: SparkSession, folder: str) -> DataFrame:
    """Run every load stage into a new store and return its gold table.

    A stage whose check fails stops the run, and gold keeps its previous
    (here: empty) contents.
    """
    return _refreshed(spark, folder).read(S.GOLD_SUMMARY)


def equipment_without_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Stored equipment with no failure in silver."""
    refine = _refine(spark, folder)
    return refine.equipment_load.final.join(refine.sensor_counts.select("equipment_id"), "equipment_id", "left_anti")


def reconcile_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts through the layers, for an end-to-end check of a run."""
    refine = _refine(spark, folder)

    def count(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias("layer"), "rows")

    inserted = refine.inserted
    parts = [
        count("log_lines", refine.run_lines),
        count("accepted_lines", refine.run_accepted),
        count("bronze_inserted", inserted),
        count("bronze", refine.bronze),
        count("silver", refine.silver),
        count("gold_rows", refine.gold),
        refine.gold.agg(F.coalesce(F.sum("sensor_failures"), F.lit(0)).cast("bigint").alias("rows")).select(
            F.lit("gold_failures").alias("layer"), "rows"
        ),
    ]
    return reduce(DataFrame.unionByName, parts)


# -- reports -------------------------------------------------------------------------------


def equipment_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return R.equipment_leaderboard(_refine(spark, folder).gold)


def top_equipment(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_equipment(_refine(spark, folder).gold)


def top_equipment_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Which equipment failed most, straight from the raw deliveries, with
    every load rule applied. Nothing stays stored: the one row is returned as it is."""
    with temporary_stages(spark):
        top = R.top_equipment(layers.equipment_totals(_refine(spark, folder).sensor_counts))
        return spark.createDataFrame(top.collect(), top.schema)


def top_equipment_per_group(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_equipment_per_group(_refine(spark, folder).gold)


def group_average_report(spark: SparkSession, folder: str) -> DataFrame:
    return R.group_average_report(_refine(spark, folder).gold)


def distinct_equipment_averages(spark: SparkSession, folder: str) -> DataFrame:
    return R.distinct_equipment_averages(_refine(spark, folder).gold)


def sensor_ranking_report(spark: SparkSession, folder: str) -> DataFrame:
    return R.sensor_ranking_report(_refine(spark, folder).gold)


def relabel_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The sensor ranking report with the labels its readers see."""
    return R.relabel_columns(sensor_ranking_report(spark, folder), REPORT_LABELS)


# -- analyses --------------------------------------------------------------------------------


def failure_free_time(spark: SparkSession, folder: str) -> DataFrame:
    return reliability.failure_free_time(_refine(spark, folder).silver)


def sensors_failing_together(spark: SparkSession, folder: str) -> DataFrame:
    return reliability.sensors_failing_together(_refine(spark, folder).silver)


def uncounted_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Failures in the log that no report counts, with the cause."""
    refine = _refine(spark, folder)
    return completeness.uncounted_failures(refine.run_lines, refine.bronze, refine.sensors, refine.equipment)


def month_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """How complete each month's failure count was on each day that logs arrived."""
    refine = _refine(spark, folder)
    events = ev.first_run_events(ev.loadable_events(ev.dedupe_per_file(refine.run_accepted)))
    return completeness.month_completeness(refine.d.stored_events, ev.unseen(events, refine.d.stored_events))


def filter_report_by_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """The sensor ranking report filtered by the page's default patterns."""
    return R.filter_by_patterns(sensor_ranking_report(spark, folder), REPORT_FILTER)


def predict_sensor_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's risk to fail on each day of June 2024."""
    refine = _refine(spark, folder)
    return failure_risk(refine.bronze, refine.sensors, *RISK_DAYS)


# -- corrections -----------------------------------------------------------------------------


def salvage_refused_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the log, then the good events of refused files, and return the latter with their file."""
    store, d = _new_store(spark, folder)
    jobs.load_bronze_events(store, d.log_lines)
    corrections.salvage_refused_files(store, d.log_lines)
    return store.read(S.SALVAGED_EVENTS)


def withdraw_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load all layers, withdraw the log files of January 2024 except resent ones, and
    return the events from log files that bronze then holds."""
    store = _refreshed(spark, folder)
    name = F.col("file_name")
    january = F.contains(name, F.lit("_202401")) & ~F.endswith(name, F.lit("_resent.txt"))
    try:
        corrections.withdraw_log_files(store, read_deliveries(spark, folder).log_lines, january)
    except Q.CheckFailed as error:
        log.warning("silver not updated: %s", error)
    return store.read(S.BRONZE_EVENTS, seed=False)


def apply_dimension_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Load all layers, correct silver by the latest names, groups and assignments, and return it."""
    store, refine = _refreshed(spark, folder), _refine(spark, folder)
    corrections.apply_dimension_changes(store, refine.equipment_load.loaded, refine.sensor_load.loaded)
    return store.read(S.SILVER_FAILURES)


# -- stored events ---------------------------------------------------------------------------


def sequence_stored_events(spark: SparkSession, folder: str) -> DataFrame:
    """Stored events numbered 1..N by time, then id."""
    stored = read_deliveries(spark, folder).stored_events.select("id", "ts_utc")
    return sequence(stored, ["ts_utc", "id"]).select("id", "rn")
