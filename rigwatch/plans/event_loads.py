"""Loading parsed sensor-log events into the insert-only bronze event table.

Each matching log file is one run, applied in order of arrival time, then
file name. A run takes its accepted lines; a file with an accepted line
whose level is not exactly ERROR or WARNING is rejected whole. Within a run,
one event is kept per id (ERROR first, then the lowest level text, then the
lowest temperature, then the lowest vibration, NaN counting highest). The
run inserts the kept events whose id is not stored yet.

Because stored rows never change, the whole sequence of runs collapses into
one declarative rule that needs no run-by-run loop: an id is inserted by the
first run (in run order) that keeps it, with that run's kept row, unless the
id was stored before the load. That is a single aggregation by id, with
map-side partial aggregation so repeated lines and resent files shrink
before the shuffle, followed by an anti-join on the stored keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigwatch.functions.logline import event_id, is_event_id, sensor_from_id, time_from_id

# Log files are recognised by a name that contains this text and ends so.
LOG_NAME_PART = "equipment_failure_sensors"
LOG_NAME_SUFFIX = ".txt"
# The only levels a bronze event may carry.
LEVELS = ("ERROR", "WARNING")
# Columns of the stored bronze event table, in stored order.
BRONZE_COLUMNS = ("id", "type_msg", "sensor_id", "temperature", "vibration", "ts_utc")


def is_log_file(file_name: Column, part: str = LOG_NAME_PART, suffix: str = LOG_NAME_SUFFIX) -> Column:
    """Whole-name match of ``*<part>*<suffix>``, case-sensitive, no wildcards."""
    return F.contains(file_name, F.lit(part)) & F.endswith(file_name, F.lit(suffix))


def log_files_only(lines: DataFrame) -> DataFrame:
    """Lines of files whose names match the log file pattern."""
    return lines.where(is_log_file(F.col("file_name")))


# Sort key of the event kept for one id inside one run, after failures (``not_error``).
KEEP_ORDER = ("type_msg", "temperature", "vibration")
# Sort keys of the event kept for one id across files: by the first run that has it, or by level and readings.
FIRST_RUN = ("arrived_at", "file_name", "not_error", *KEEP_ORDER)
BEST_EVENT = ("not_error", *KEEP_ORDER, "file_name")


def _smallest(*names: str) -> Column:
    """The row that comes first in the order of these columns, each held once."""
    not_error = (F.col("type_msg") != "ERROR").alias("not_error")
    return F.min(F.struct(*[not_error if n == "not_error" else F.col(n) for n in names])).alias("_k")


def bad_level_lines(accepted: DataFrame) -> DataFrame:
    """Accepted lines whose level is neither ERROR nor WARNING (case-sensitive)."""
    return accepted.where(~F.col("type_msg").isin(*LEVELS))


def dedupe_per_file(accepted: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One kept event per file and id, plus ``bad_level``: whether any of the
    file's lines for that id has a level outside ERROR/WARNING.

    Columns: ``file_name``, ``id``, ``arrived_at``, ``sensor_id``, ``ts_utc``,
    ``type_msg``, ``temperature``, ``vibration`` (readings still doubles) and
    ``bad_level``. Repeated lines collapse map-side before the shuffle.
    Columns in ``carry`` come along from the kept line; among equal lines, the
    one that is smallest in them is kept.
    """
    payload = ["arrived_at", "sensor_id", "ts_utc", *KEEP_ORDER, *carry]
    picked = accepted.groupBy("file_name", "id").agg(
        _smallest("not_error", *KEEP_ORDER, *carry, "arrived_at", "sensor_id", "ts_utc"),
        F.max(~F.col("type_msg").isin(*LEVELS)).alias("bad_level"),
    )
    return picked.select("file_name", "id", *[F.col("_k." + p).alias(p) for p in payload], "bad_level")


def rejected_files(kept: DataFrame) -> DataFrame:
    """``file_name`` of every file with an accepted line outside the level
    domain, from :func:`dedupe_per_file` output."""
    # Reading type_msg keeps the kept-row aggregate intact in this branch, so
    # it stays identical to the one loadable_events reads and Spark reuses
    # one shuffle for both instead of parsing the log twice.
    return kept.where(F.col("bad_level") & F.col("type_msg").isNotNull()).select("file_name").distinct()


def loadable_events(kept: DataFrame) -> DataFrame:
    """Kept events of the files that are not rejected.

    The rejected-file list has one row per rejected file, so Spark
    broadcasts it once its size is known at run time.
    """
    # bad_level is read here for the same reason type_msg is read above.
    both = kept.where(F.col("bad_level").isNotNull())
    return both.join(rejected_files(kept), "file_name", "left_anti").drop("bad_level")


def rejected_log_files(accepted: DataFrame) -> DataFrame:
    """``file_name`` of every file with a line outside the level domain."""
    return rejected_files(dedupe_per_file(accepted))


def loadable_lines(accepted: DataFrame) -> DataFrame:
    """Accepted lines of the files that are not rejected.

    This reads the lines twice, so it suits lines that are parsed and stored.
    The names of rejected files are few beside the lines, which stay where they are.
    """
    refused = bad_level_lines(accepted).select("file_name").distinct()
    return accepted.join(F.broadcast(refused), "file_name", "left_anti")


def first_run_events(events: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """For every id, the event kept by the first run (arrival, then file
    name) that has it. ``events`` are accepted lines, or what
    :func:`dedupe_per_file` keeps of them: the result is the same."""
    payload = ["file_name", "arrived_at", *KEEP_ORDER, "sensor_id", "ts_utc", *carry]
    picked = events.groupBy("id").agg(_smallest(*FIRST_RUN, *carry, "sensor_id", "ts_utc"))
    return picked.select("id", *[F.col("_k." + p).alias(p) for p in payload])


def best_events(events: DataFrame) -> DataFrame:
    """For every id, the event preferred across all files at once (level,
    then readings), ignoring arrival order; from lines or kept events, as
    :func:`first_run_events`."""
    payload = ["file_name", *KEEP_ORDER, "sensor_id", "ts_utc"]
    picked = events.groupBy("id").agg(_smallest(*BEST_EVENT, "sensor_id", "ts_utc"))
    return picked.select("id", *[F.col("_k." + p).alias(p) for p in payload])


def to_bronze_types(events: DataFrame) -> DataFrame:
    """Narrow the parsed double readings to the stored 4-byte floats."""
    return events.withColumns(
        {
            "temperature": F.col("temperature").cast("float"),
            "vibration": F.col("vibration").cast("float"),
        }
    )


def unseen(events: DataFrame, stored: DataFrame) -> DataFrame:
    """Events whose id is not stored, compared by key only."""
    return events.join(stored.select("id"), "id", "left_anti")


def new_events_by_day(lines: DataFrame, stored: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """Of every id that is not stored, the event that comes first in ``order``, with its ``event_date``.

    The same events as :func:`first_run_events` (:data:`FIRST_RUN`) or :func:`best_events`
    (:data:`BEST_EVENT`) followed by :func:`unseen`, for large loads. An id stands for a time and a
    sensor, and two numbers are sorted faster than long texts that begin alike. Lines and stored keys
    are moved once, into ranges of time, so that the events of a day already lie together when they are written.
    """
    key = ["event_date", "ts_utc", "sensor_id"]
    # a stored id of another form equals no event's
    known = stored.where(is_event_id(F.col("id"))).select(time_from_id(F.col("id")).alias("ts_utc"), sensor_from_id(F.col("id")).alias("sensor_id"))
    both = lines.withColumn("is_new", F.lit(True)).unionByName(known.withColumn("is_new", F.lit(False)), allowMissingColumns=True)
    both = both.withColumn("event_date", F.to_date("ts_utc")).repartitionByRange(*key)
    first = both.groupBy(*key).agg(_smallest("is_new", *order)).where("_k.is_new")
    return first.select(event_id(F.col("ts_utc"), F.col("sensor_id")).alias("id"), *key, "_k.file_name", *[F.col("_k." + c) for c in KEEP_ORDER])


def plan_bronze_inserts(accepted: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows the load appends to bronze, with the inserting run's ``file_name``.

    ``accepted``: accepted lines of matching log files (all runs of the load).
    ``stored``: the bronze table before the load (only ``id`` is read).
    The lines are parsed once: the per-file dedupe feeds both the list of
    rejected files and the choice of the first run per id.
    """
    first = first_run_events(loadable_events(dedupe_per_file(accepted)))
    return to_bronze_types(unseen(first, stored)).select("file_name", *BRONZE_COLUMNS)


def plan_stored_inserts(accepted: DataFrame, stored: DataFrame) -> DataFrame:
    """What :func:`plan_bronze_inserts` gives, for accepted lines that are parsed and stored.

    Reading such lines twice costs little, so refused files are found first and
    every event is moved once, to choose its run.
    """
    first = first_run_events(loadable_lines(accepted))
    return to_bronze_types(unseen(first, stored)).select("file_name", *BRONZE_COLUMNS)


def plan_backfill(accepted: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows a one-batch load of all files appends: one event per id chosen
    across files by level and readings, minus stored ids."""
    best = best_events(loadable_events(dedupe_per_file(accepted)))
    return to_bronze_types(unseen(best, stored)).select(*BRONZE_COLUMNS)


def key_conflicts(accepted: DataFrame) -> DataFrame:
    """Ids with both an ERROR and a WARNING line inside one file."""
    counts = accepted.groupBy("file_name", "id").agg(
        F.count_if(F.col("type_msg") == "ERROR").alias("n_error"),
        F.count_if(F.col("type_msg") == "WARNING").alias("n_warning"),
    )
    return counts.where((F.col("n_error") > 0) & (F.col("n_warning") > 0))


def shadowed_failures(accepted: DataFrame, stored: DataFrame) -> DataFrame:
    """Failures a run keeps but cannot insert because the id is stored as a WARNING.

    The stored row of an id is the pre-load one if there is one, otherwise
    the row its first run inserted. Each such id is reported once, with the
    first run in which it was shadowed.
    """
    kept = loadable_events(dedupe_per_file(accepted))
    run = F.struct("arrived_at", "file_name")
    first = kept.groupBy("id").agg(F.min(F.struct(run.alias("r"), F.col("type_msg"))).alias("_f")).select(
        "id", F.col("_f.r").alias("_first_run"), F.col("_f.type_msg").alias("_first_type")
    )
    prior = stored.select("id", F.col("type_msg").alias("_stored_type"))
    shadowed = (
        kept.where(F.col("type_msg") == "ERROR")
        .join(first, "id")
        .join(prior, "id", "left")
        .where(
            F.coalesce(F.col("_stored_type"), F.col("_first_type")).eqNullSafe("WARNING")
            & (F.col("_stored_type").isNotNull() | (run > F.col("_first_run")))
        )
    )
    earliest = shadowed.groupBy("id").agg(F.min(F.struct(run.alias("r"), "sensor_id", "ts_utc")).alias("_s"))
    return earliest.select(
        "id",
        F.col("_s.sensor_id").alias("sensor_id"),
        F.col("_s.ts_utc").alias("ts_utc"),
        F.col("_s.r.file_name").alias("file_name"),
    )


def run_row_counts(lines: DataFrame, inserted: DataFrame) -> DataFrame:
    """Per log file: lines received and events inserted."""
    rows_in = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_in"))
    ins = inserted.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_inserted"))
    return rows_in.join(ins, "file_name", "left").select(
        "file_name",
        F.col("rows_in").cast("bigint"),
        F.coalesce("rows_inserted", F.lit(0)).cast("bigint").alias("rows_inserted"),
    )


def preview_per_run(inserted: DataFrame, n: int = 50) -> DataFrame:
    """Up to ``n`` inserted rows per run, those with the smallest ids.

    A per-run top-n: Spark applies the limit inside each map task before the
    shuffle, so a run with many inserts sends at most ``n`` rows per task.
    """
    w = Window.partitionBy("file_name").orderBy("id")
    return inserted.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")
