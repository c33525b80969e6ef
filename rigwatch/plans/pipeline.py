"""The whole refinement, raw deliveries to gold, as one lazy plan.

:class:`Refinement` wires every stage together without writing anything:
parse the log, plan the three insert-only bronze loads, enrich the failures
(silver) and summarise them (gold). Each stage is a DataFrame built on the
previous ones, so Catalyst sees the whole chain and prunes columns and
pushes filters down to the Parquet scans. The store-writing jobs in
:mod:`rigwatch.plans.jobs` use the same stage functions on stored tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.functions.logline import event_id
from rigwatch.operators.dimensions import scan_equipment_json, scan_sensors_csv
from rigwatch.operators.parsing import accepted_lines, parse_log_lines
from rigwatch.plans import event_loads as ev
from rigwatch.plans import layers
from rigwatch.plans.insert_only import InsertOnlyPlan, plan_insert_only
from rigwatch.session import materialize
from rigwatch.sources.deliveries import Deliveries, read_deliveries

# Sensor-assignment files are recognised by a name with this text and suffix.
SENSOR_FILE_PART = "equipment_sensors"
SENSOR_FILE_SUFFIX = ".csv"

EQUIPMENT_SCHEMA = "equipment_id bigint, name string, group_name string"
SENSOR_SCHEMA = "sensor_id bigint, equipment_id bigint"


def sensor_files_only(lines: DataFrame) -> DataFrame:
    """Lines of files named like sensor-assignment CSV files."""
    name = F.col("file_name")
    return lines.where(F.contains(name, F.lit(SENSOR_FILE_PART)) & F.endswith(name, F.lit(SENSOR_FILE_SUFFIX)))


def plan_equipment_load(docs: DataFrame, stored: DataFrame) -> InsertOnlyPlan:
    """Insert-only load of equipment documents, one run per document in
    order of delivery time, then document id."""
    records = scan_equipment_json(docs.select("doc_id", "file_name", "delivered_at", "body"))
    return plan_insert_only(
        records,
        stored,
        key="equipment_id",
        values=["name", "group_name"],
        run_order=["delivered_at", "doc_id"],
        deliveries=docs.select("doc_id", "file_name", "delivered_at"),
    )


def plan_sensor_load(lines: DataFrame, stored: DataFrame) -> InsertOnlyPlan:
    """Insert-only load of sensor-assignment files, one run per file in
    order of file name."""
    files = sensor_files_only(lines.select("line_id", "file_name", "line_no", "line"))
    return plan_insert_only(
        scan_sensors_csv(files),
        stored,
        key="sensor_id",
        values=["equipment_id"],
        run_order=["file_name"],
        deliveries=files.select("file_name"),
    )


class Refinement:
    """Lazy DataFrames for every stage from raw deliveries to gold.

    ``stored_equipment`` and ``stored_sensors`` are the bronze dimension
    tables before the load (empty by default); the bronze events stored
    before the load come with the deliveries.
    """

    def __init__(
        self,
        deliveries: Deliveries,
        stored_equipment: DataFrame | None = None,
        stored_sensors: DataFrame | None = None,
    ) -> None:
        self.d = deliveries
        spark = deliveries.log_lines.sparkSession
        if stored_equipment is None:
            stored_equipment = spark.createDataFrame([], EQUIPMENT_SCHEMA)
        if stored_sensors is None:
            stored_sensors = spark.createDataFrame([], SENSOR_SCHEMA)
        self._stored_equipment = stored_equipment
        self._stored_sensors = stored_sensors

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Refinement:
        return cls(read_deliveries(spark, folder))

    # -- sensor log -------------------------------------------------------
    @cached_property
    def parsed_lines(self) -> DataFrame:
        """Every log line, parsed, with its rejection reason."""
        return parse_log_lines(self.d.log_lines)

    @cached_property
    def run_lines(self) -> DataFrame:
        """Lines of the files the event load reads (name pattern match)."""
        return ev.log_files_only(self.d.log_lines)

    @cached_property
    def run_accepted(self) -> DataFrame:
        """Accepted lines of matching log files."""
        return accepted_lines(parse_log_lines(self.run_lines))

    # -- bronze -------------------------------------------------------------
    @cached_property
    def equipment_load(self) -> InsertOnlyPlan:
        return plan_equipment_load(self.d.equipment_docs, self._stored_equipment)

    @cached_property
    def sensor_load(self) -> InsertOnlyPlan:
        return plan_sensor_load(self.d.sensor_lines, self._stored_sensors)

    @cached_property
    def bronze_inserts(self) -> DataFrame:
        """Events the log load appends, with the inserting file's name."""
        return ev.plan_bronze_inserts(self.run_accepted, self.d.stored_events)

    @cached_property
    def inserted(self) -> DataFrame:
        """The bronze inserts, computed once for the stages built on them.

        This is what the bronze load writes; silver, gold and the run
        reports all start from it, so it is materialised (in the shared
        checkpoint folder) instead of re-parsing the log for each of them.
        So are the parsed lines, without the event key, which follows from the rest.
        """
        parsed = materialize(self.run_accepted.select("file_name", "arrived_at", *[c for c in ev.BRONZE_COLUMNS if c != "id"]))
        accepted = parsed.withColumn("id", event_id(F.col("ts_utc"), F.col("sensor_id")))
        return materialize(ev.plan_stored_inserts(accepted, self.d.stored_events))

    @cached_property
    def bronze(self) -> DataFrame:
        """Stored events plus the events this load inserts."""
        stored = self.d.stored_events.select(*ev.BRONZE_COLUMNS)
        return stored.unionByName(self.inserted.select(*ev.BRONZE_COLUMNS))

    @cached_property
    def equipment(self) -> DataFrame:
        """The bronze equipment table after the load, computed once.

        Dimension tables are small; materialising them keeps the planning of
        insert-only runs out of every later join.
        """
        return materialize(self.equipment_load.final)

    @cached_property
    def sensors(self) -> DataFrame:
        """The bronze sensor-assignment table after the load, computed once."""
        return materialize(self.sensor_load.final)

    # -- silver and gold ----------------------------------------------------
    @cached_property
    def enriched(self) -> DataFrame:
        """Every bronze failure with its equipment, nulls where unknown."""
        return layers.enrich_failures(self.bronze, self.sensors, self.equipment)

    @cached_property
    def silver(self) -> DataFrame:
        """Silver as the load would leave it, starting from empty."""
        return layers.resolved_or_nothing(self.enriched, self.bronze, self.sensors, self.equipment)

    @cached_property
    def sensor_counts(self) -> DataFrame:
        """Failures per sensor, one row per failing sensor, computed once."""
        return layers.sensor_failures_from_bronze(self.bronze, self.sensors, self.equipment)

    @cached_property
    def gold(self) -> DataFrame:
        return layers.gold_from_sensor_counts(self.sensor_counts)
