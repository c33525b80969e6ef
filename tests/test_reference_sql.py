"""Spark queries against independent DuckDB SQL over the same tables."""

import math
import os

import duckdb
import pytest

from rigwatch.plans import oracle
from rigwatch.plans import queries as q

CASES = {
    "parse_failure_log": (q.parse_failure_log, oracle.PARSE_FAILURE_LOG_SQL),
    "valid_readings": (q.valid_readings, oracle.VALID_READINGS_SQL),
    "rejected_log_lines": (q.rejected_log_lines, oracle.REJECTED_LOG_LINES_SQL),
    "parse_reason_counts": (q.parse_reason_counts, oracle.PARSE_REASON_COUNTS_SQL),
    "check_level_domain": (q.check_level_domain, oracle.CHECK_LEVEL_DOMAIN_SQL),
    "event_key_conflicts": (q.event_key_conflicts, oracle.EVENT_KEY_CONFLICTS_SQL),
    "load_bronze_events": (q.load_bronze_events, oracle.LOAD_BRONZE_EVENTS_SQL),
    "sequence_stored_events": (q.sequence_stored_events, oracle.SEQUENCE_STORED_EVENTS_SQL),
    "dedupe_events": (q.dedupe_events, oracle.DEDUPE_EVENTS_SQL),
    "unseen_events": (q.unseen_events, oracle.UNSEEN_EVENTS_SQL),
    "backfill_bronze_events": (q.backfill_bronze_events, oracle.BACKFILL_BRONZE_EVENTS_SQL),
    "shadowed_failures": (q.shadowed_failures, oracle.SHADOWED_FAILURES_SQL),
    "filter_failures": (q.filter_failures, oracle.FILTER_FAILURES_SQL),
    "project_to_bronze_schema": (q.project_to_bronze_schema, oracle.PROJECT_TO_BRONZE_SCHEMA_SQL),
    "load_preview": (q.load_preview, oracle.LOAD_PREVIEW_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 4)
    if hasattr(v, "isoformat"):
        return v.replace(tzinfo=None).isoformat()
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, folder, name):
    query, sql = CASES[name]
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in ("equipment_json", "sensor_csv", "failure_log", "event_store"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    expected = _rows(con.execute(sql).fetchall())
    got = _rows(query(spark, folder).collect())
    assert got == expected


LAYER_CASES = [
    "load_bronze_equipment",
    "load_bronze_sensors",
    "enrich_failures",
    "load_silver_failures",
    "build_gold_summary",
    "total_failures",
    "failures_by_equipment",
    "avg_failures_by_group",
    "failures_by_sensor",
    "equipment_leaderboard",
    "top_equipment",
    "top_equipment_per_group",
    "sensor_ranking_report",
    "equipment_without_failures",
    "unregistered_sensors",
    "rejected_deliveries",
]


@pytest.mark.parametrize("name", LAYER_CASES)
def test_layer_query_matches_sql(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.01")
    query = getattr(q, name)
    sql = getattr(oracle, name.upper() + "_SQL")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in ("equipment_json", "sensor_csv", "failure_log", "event_store"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    assert _rows(query(spark, folder).collect()) == _rows(con.execute(sql).fetchall())
