"""A Parquet store for the bronze, silver and gold layers.

Every write of a table goes to a folder of its own, and once it is complete, a
small notice in the table's ``writes`` folder makes it count. A write adds rows
(loads), replaces all earlier ones (gold snapshots, corrections) or merges the
files of some days, which leaves the rows as they are. These
notices are the one place that says what a table holds, for batch reads and for
streams alike: a reader sees a write whole or not at all, and a stream goes on
after a correction. A notice can also record how far the rows go that the write
was made from, so that the next load starts there; both take effect together.

A table may also have a *seed*: rows stored elsewhere before the store existed
(for bronze events, the event table that was already loaded); reads return
seed plus stored rows.

The anti-join that keeps loads insert-only reads the table it appends to,
so a table must have a single writer at a time.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rigwatch.session import COMPRESSION

BRONZE_EQUIPMENT = "bronze/equipment"
BRONZE_SENSORS = "bronze/equipment_sensors"
BRONZE_EVENTS = "bronze/equipment_failure_sensors"
SILVER_FAILURES = "silver/equipment_failure_sensors"
GOLD_SUMMARY = "gold/equipment_failures_summary"
SENSOR_COUNTS = "gold/sensor_failure_counts"
SILVER_PENDING = "silver/pending_failures"
SILVER_UNRESOLVED = "silver/unresolved_failures"
LEADERBOARD = "gold/equipment_leaderboard"
HOURLY_FAILURES = "gold/hourly_failures"
ALERT_CHANGES = "gold/alert_changes"
SALVAGED_EVENTS = "bronze/salvaged_events"
SKIPPED_MOVES = "silver/skipped_sensor_moves"
QUARANTINE_LINES = "quarantine/rejected_log_lines"
LOAD_REPORTS = "reports/load_runs"

SCHEMAS = {
    BRONZE_EQUIPMENT: "equipment_id bigint, name string, group_name string",
    BRONZE_SENSORS: "sensor_id bigint, equipment_id bigint",
    BRONZE_EVENTS: "id string, type_msg string, sensor_id bigint, temperature float, vibration float, "
    "ts_utc timestamp_ntz",
    SILVER_FAILURES: "id string, equipment_id bigint, sensor_id bigint, name string, group_name string, "
    "type_msg string, temperature float, vibration float, ts_utc timestamp_ntz",
    GOLD_SUMMARY: "equipment_id bigint, name string, group_name string, total_failures bigint, "
    "avg_failures_per_asset double, sensor_id bigint, sensor_failures bigint, "
    "sensor_rank_by_equipment bigint, sensor_rank_by_equipment_group bigint",
    SENSOR_COUNTS: "equipment_id bigint, name string, group_name string, sensor_id bigint, sensor_failures bigint",
    SILVER_PENDING: "id string, equipment_id bigint, sensor_id bigint, name string, group_name string, "
    "type_msg string, temperature float, vibration float, ts_utc timestamp_ntz",
    SILVER_UNRESOLVED: "id string, sensor_id bigint, equipment_id bigint",
    LEADERBOARD: "equipment_id bigint, name string, total_failures bigint",
    HOURLY_FAILURES: "equipment_id bigint, name string, group_name string, hour_start timestamp_ntz, n_failures bigint",
    ALERT_CHANGES: "equipment_id bigint, name string, group_name string, hour_start timestamp_ntz, n_failures bigint, "
    "usual_failures double, status string, silver_write bigint",
    SALVAGED_EVENTS: "file_name string, id string, type_msg string, sensor_id bigint, temperature float, "
    "vibration float, ts_utc timestamp_ntz",
    SKIPPED_MOVES: "file_name string, line_no bigint, sensor_id bigint, equipment_id bigint",
    QUARANTINE_LINES: "line_id bigint, file_name string, line_no bigint, value string, reason string",
    LOAD_REPORTS: "stage string, kind string, file_name string, rows_in bigint, rows_inserted bigint, "
    "status string, run_id string",
}

# Event tables are stored partitioned by the event's calendar day. An event
# key embeds its timestamp, so a load only needs the stored keys of the days
# it touches, and Spark can skip every other day's files.
DATE_PARTITIONED = {BRONZE_EVENTS: "ts_utc", SILVER_FAILURES: "ts_utc"}
EVENT_DATE = "event_date"
NOTICE_SCHEMA = "number bigint, kind string, folder string"
# Size to which the files of a day are merged.
FILE_BYTES = 128 * 1024 * 1024
MERGED = "merged-"


class Write(NamedTuple):
    """One write of a table. Its kind is 'add', 'replace', 'merge' or, if it only records progress, 'mark'."""

    number: int
    kind: str
    folder: str


class Prepared(NamedTuple):
    """Rows written for a table that do not count yet, with all columns they came with."""

    table: str
    write: Write
    rows: DataFrame
    n: int


def columns(table: str) -> list[str]:
    """Column names of a layer table, in stored order."""
    return [c.strip().split(" ")[0] for c in SCHEMAS[table].split(",")]


def event_days(events: DataFrame) -> list[dt.date]:
    """The calendar days on which events happened."""
    return [r.day for r in events.select(F.to_date("ts_utc").alias("day")).distinct().collect()]


def project(df: DataFrame, table: str) -> DataFrame:
    """Select and type ``df``'s columns as the layer ``table`` stores them
    (for instance, readings parsed as doubles become 4-byte floats)."""
    types = [c.strip().split(" ", 1) for c in SCHEMAS[table].split(",")]
    return df.select(*[F.col(name).cast(kind).alias(name) for name, kind in types])


class LayerStore:
    """Tables of the three layers under one root folder (local or shared)."""

    def __init__(self, spark: SparkSession, root: str, seeds: dict[str, DataFrame] | None = None) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.seeds = dict(seeds or {})

    # -- writes of a table ---------------------------------------------------
    def notices(self, table: str) -> str:
        """The folder with a JSON file for each write of a table (see :data:`NOTICE_SCHEMA`)."""
        fs, folder = self._fs(f"{self.root}/{table}/writes")
        fs.mkdirs(folder)  # a stream may start before the first write
        return f"{self.root}/{table}/writes"

    def _fs(self, path: str):
        hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def _writes(self, table: str) -> list[Write]:
        fs, folder = self._fs(self.notices(table))
        names = [st.getPath().getName() for st in fs.listStatus(folder)]
        parts = [n.split(".") for n in names if not n.startswith(("_", "."))]
        return sorted(Write(int(number), kind, folder) for number, kind, folder, _ in parts)

    def _notice(self, table: str, write: Write) -> str:
        return f"{self.notices(table)}/{write.number:08d}.{write.kind}.{write.folder}.json"

    def _next(self, table: str, kind: str) -> Write:
        return Write(self.last_write(table) + 1, kind, (MERGED if kind == "merge" else "") + uuid.uuid4().hex)

    def last_write(self, table: str) -> int:
        """The number of the latest write; 0 before the first."""
        return max((w.number for w in self._writes(table)), default=0)

    def progress(self, table: str, source: str) -> int:
        """The last write of ``source`` whose rows ``table`` has taken in."""
        io = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils
        for write in reversed(self._writes(table)):
            fs, path = self._fs(self._notice(table, write))
            stream = fs.open(path)
            try:
                known = json.loads(io.toString(stream, "UTF-8"))["progress"]
            finally:
                stream.close()
            if source in known:
                return known[source]
        return 0

    def replaced_between(self, table: str, after: int, upto: int) -> bool:
        """Whether a write after the first and up to the second replaced earlier rows."""
        return any(w.kind == "replace" and after < w.number <= upto for w in self._writes(table))

    def _announce(self, table: str, write: Write, progress: dict[str, int] | None) -> None:
        fs, hidden = self._fs(f"{self.notices(table)}/_{write.folder}")
        out = fs.create(hidden, False)
        out.writeBytes(json.dumps({**write._asdict(), "progress": progress or {}}))
        out.close()
        if not fs.rename(hidden, self._fs(self._notice(table, write))[1]):
            raise RuntimeError(f"write {write.number} of {table} could not be announced")

    # -- reads -------------------------------------------------------------
    def empty(self, table: str) -> DataFrame:
        """No rows, in a form that Spark knows to be empty before it runs: joins with them cost nothing."""
        types = [c.strip().split(" ", 1) for c in SCHEMAS[table].split(",")]
        return self.spark.range(0).select(*[F.lit(None).cast(kind).alias(name) for name, kind in types]).where(F.lit(False))

    def holds(self, table: str) -> bool:
        """Whether the table may have rows: it has a seed or files."""
        return table in self.seeds or bool(self._folders(table))

    def _folders(self, table: str, after: int = 0, upto: int | None = None) -> list[str]:
        """The folders with the rows that were written after one write and up to another.

        A merge holds the rows that earlier writes have for its days, and stands for
        them when the whole table is read. Who reads on from some write gets each
        row as it was first written, so a merge brings them nothing again.
        """
        writes = [w for w in self._writes(table) if upto is None or w.number <= upto]
        base = max((w.number for w in writes if w.kind == "replace"), default=0)
        first = base if base > after else after + 1
        unread = [w for w in writes if w.number >= first and w.kind != "mark"]
        if after >= max(base, 1):
            unread = [w for w in unread if w.kind != "merge"]
        folders = {w: self._folder(table, w) for w in unread}
        if all(w.kind != "merge" for w in unread):
            return list(folders.values())
        current, merged = [], set()
        for write in reversed(unread):
            fs, path = self._fs(folders[write])
            days = {d for st in fs.listStatus(path) if (d := st.getPath().getName()).startswith(EVENT_DATE)}
            current += [f"{folders[write]}/{day}" for day in sorted(days - merged)]
            merged |= days if write.kind == "merge" else set()
        return current

    def files(self, table: str) -> DataFrame:
        """The current files of an event table with their ``event_date``, ``path`` and ``length`` in bytes."""
        folders = self._folders(table)
        if not folders:
            return self.spark.createDataFrame([], f"{EVENT_DATE} date, path string, length bigint")
        found = self.spark.read.format("binaryFile").option("basePath", f"{self.root}/{table}").load(folders)
        return found.select(F.col(EVENT_DATE).cast("date"), "path", "length")

    def _stored(self, table: str, after: int, upto: int | None) -> DataFrame | None:
        folders = self._folders(table, after, upto)
        if not folders:
            return None
        schema = SCHEMAS[table] + (f", {EVENT_DATE} date" if table in DATE_PARTITIONED else "")
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/{table}").parquet(*folders)

    def read(self, table: str, seed: bool = True, after: int = 0, upto: int | None = None) -> DataFrame:
        """The table's current rows: its seed (unless left out) and what is stored.

        ``after`` and ``upto`` are numbers of writes. Only what was written
        after the first is read then, without the seed; if earlier rows were
        replaced since, that is all stored rows.
        """
        return self._read(table, F.lit(True), F.lit(True), seed and not after, after, upto)

    def _read(self, table: str, seed_rows: Column, stored_rows: Column, seed: bool = True, after: int = 0, upto: int | None = None) -> DataFrame:
        parts = []
        if seed and table in self.seeds:
            parts.append(self.seeds[table].where(seed_rows).select(*columns(table)))
        if (stored := self._stored(table, after, upto)) is not None:
            parts.append(stored.where(stored_rows).select(*columns(table)))
        return reduce(DataFrame.unionByName, parts) if parts else self.empty(table)

    def read_for_dates(self, table: str, days: list[dt.date]) -> DataFrame:
        """The rows of an event table whose event day is in ``days``.

        The days are a plain filter on the partition column, so Spark lists
        and reads only their folders. Their number is bounded by the calendar.
        """
        return self._read(table, F.to_date(DATE_PARTITIONED[table]).isin(days), F.col(EVENT_DATE).isin(days))

    # -- adding and replacing rows --------------------------------------------
    def append(self, df: DataFrame, table: str, progress: dict[str, int] | None = None) -> int:
        """Append ``df`` and return the number of rows written.

        The count is observed during the write itself. ``df`` is first asked
        for one row, so materialise it if that row is costly to find.
        ``progress`` gives, by source table, the last write taken in.
        """
        if df.isEmpty():
            # Nothing to write; adaptive execution would drop the empty plan,
            # metrics node included, so there would be no count to observe.
            if progress:
                self._announce(table, self._next(table, "mark"), progress)
            return 0
        return self._write(df, table, "add", progress)

    def replace(self, df: DataFrame, table: str, progress: dict[str, int] | None = None) -> int:
        """Publish ``df`` as the table's new complete contents; readers see the old rows or the new ones, never a mix."""
        return self._write(df, table, "replace", progress)

    def merge_files(self, table: str, file_bytes: int = FILE_BYTES) -> int:
        """Merge the files of each day of an event table that has more than its size needs.

        Returns the number of rows written anew. Other days stay as they are, and so
        do merged ones until rows are added to them. Readers and streams that
        are under way go on with the files they know, which stay in place.
        """
        pieces = F.greatest(F.lit(1), F.floor(F.sum("length") / file_bytes))
        done = F.bool_and(F.contains("path", F.lit(f"/write={MERGED}")))
        days = self.files(table).groupBy(EVENT_DATE).agg(F.count(F.lit(1)).alias("files"), pieces.alias("pieces"), done.alias("done"))
        crowded = [(r[EVENT_DATE], r.pieces) for r in days.where("files > pieces and not done").collect()]
        if not crowded:
            return 0
        # each piece of a day is written by a task of its own
        tasks = [0, *accumulate(n for _, n in crowded)]
        plan = self.spark.createDataFrame([(d, n, first) for (d, n), first in zip(crowded, tasks)], f"{EVENT_DATE} date, pieces bigint, first bigint")
        day = F.to_date(DATE_PARTITIONED[table])
        rows = self._read(table, F.lit(False), F.col(EVENT_DATE).isin([d for d, _ in crowded]), seed=False)
        rows = rows.withColumn(EVENT_DATE, day).join(plan, EVENT_DATE)
        task = F.col("first") + F.pmod(F.xxhash64(columns(table)[0]), "pieces")
        rows = rows.repartitionById(tasks[-1], task.cast("int"))
        return self._write(rows.select(*columns(table)), table, "merge", None)

    def prepare(self, df: DataFrame, table: str) -> Prepared:
        """Write ``df`` to where the table will have it, so that it can be checked there before it is published.

        It may have more columns than the table; readers of the table do not see them. Rows that come
        with their ``event_date`` are taken to lie together by day and are written as they lie.
        """
        write = self._next(table, "add")
        self._save(df, table, write)
        rows = self.spark.read.schema(df.schema).parquet(self._folder(table, write)).select(*df.columns)
        # Counted in the files: a plan that turns out empty while it runs observes nothing.
        return Prepared(table, write, rows, rows.count())

    def publish(self, prepared: Prepared, progress: dict[str, int] | None = None) -> int:
        """Let prepared rows count from now on, and return their number. ``progress`` is as for :meth:`append`."""
        if prepared.n or progress:
            write = prepared.write if prepared.n else prepared.write._replace(kind="mark")
            self._announce(prepared.table, write, progress)
        return prepared.n

    def _folder(self, table: str, write: Write) -> str:
        return f"{self.root}/{table}/write={write.folder}"

    def _write(self, df: DataFrame, table: str, kind: str, progress: dict[str, int] | None) -> int:
        write = self._next(table, kind)
        obs = Observation(f"{kind}_{table.replace('/', '_')}")
        self._save(df.observe(obs, F.count(F.lit(1)).alias("rows")), table, write)
        self._announce(table, write, progress)
        return int(obs.get.get("rows", 0))

    def _save(self, rows: DataFrame, table: str, write: Write) -> None:
        if table in DATE_PARTITIONED:
            # Rebalance by day: one file per day per write instead of one per
            # task and day, while adaptive execution still splits a hot day
            # into several files.
            if EVENT_DATE not in rows.columns:
                rows = rows.withColumn(EVENT_DATE, F.to_date(DATE_PARTITIONED[table]))
                rows = rows if write.kind == "merge" else rows.hint("rebalance", EVENT_DATE)
            rows.write.partitionBy(EVENT_DATE).parquet(self._folder(table, write), compression=COMPRESSION)
        else:
            rows.write.parquet(self._folder(table, write), compression=COMPRESSION)
