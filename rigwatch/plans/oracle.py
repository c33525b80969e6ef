"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

Each constant computes one query's result directly from the input tables,
registered as views under their names (``failure_log``, ``event_store``,
...). The tests run them in DuckDB and compare with the Spark queries. They
restate the rules independently (a different engine, regular-expression
library and formulation), so a mistake has to be made twice to pass.
"""

from __future__ import annotations

# Unicode whitespace stripped from line and field ends, as DuckDB string
# expressions (the token patterns below spell the same set as an RE2 class).
_WS_CHARS = (
    "chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||"
    "chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||"
    "chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)"
)
_NUM_RE = r"[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))"
_TS_RE = r"^\[([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})(?:[ T]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2}))?\]"

# Every log line with its parse outcome (the rules in order, first failure wins).
PARSED_CTE = f"""
s0 AS (
  SELECT line_id, file_name, line_no, arrived_at, value,
         trim(value, {_WS_CHARS}) AS s
  FROM failure_log
),
s1 AS (
  SELECT *,
    regexp_matches(s, '{_TS_RE}') AS ts_ok,
    TRY_CAST(regexp_extract(s, '{_TS_RE}', 1) AS INTEGER) AS y,
    TRY_CAST(regexp_extract(s, '{_TS_RE}', 2) AS INTEGER) AS mo,
    TRY_CAST(regexp_extract(s, '{_TS_RE}', 3) AS INTEGER) AS d,
    coalesce(TRY_CAST(regexp_extract(s, '{_TS_RE}', 4) AS INTEGER), 0) AS h,
    coalesce(TRY_CAST(regexp_extract(s, '{_TS_RE}', 5) AS INTEGER), 0) AS mi,
    coalesce(TRY_CAST(regexp_extract(s, '{_TS_RE}', 6) AS INTEGER), 0) AS se,
    regexp_matches(s, '^[^\\t]*\\t[^\\t]*\\t[^\\t]*\\t') AS four,
    regexp_extract(s, '(?s)^[^\\t]*\\t([^\\t]*)\\t([^\\t]*)\\t(.*)$', 1) AS f2,
    regexp_extract(s, '(?s)^[^\\t]*\\t([^\\t]*)\\t([^\\t]*)\\t(.*)$', 2) AS f3,
    regexp_extract(s, '(?s)^[^\\t]*\\t([^\\t]*)\\t([^\\t]*)\\t(.*)$', 3) AS f4
  FROM s0
),
s2 AS (
  SELECT *,
    CASE WHEN ts_ok AND y >= 1 AND h < 24 AND mi < 60 AND se < 60
         THEN try(make_timestamp(y, mo, d, h, mi, se)) END AS ts,
    TRY_CAST(nullif(regexp_extract(f3, '\\[([0-9]+)\\]', 1), '') AS BIGINT) AS sid,
    trim(f4, {_WS_CHARS}) AS m0
  FROM s1
),
s3 AS (
  SELECT *,
    CASE WHEN length(m0) >= 2 AND starts_with(m0, '(') AND ends_with(m0, ')')
         THEN substr(m0, 2, length(m0) - 2) ELSE m0 END AS m
  FROM s2
),
s4 AS (
  SELECT *,
    length(m) - length(replace(m, ',', '')) = 1 AS one_comma,
    nullif(regexp_extract(trim(split_part(m, ',', 1), {_WS_CHARS}), '([^\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x{{85}}\\x{{a0}}\\x{{1680}}\\x{{2000}}-\\x{{200a}}\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}]+)$', 1), '') AS t_tok,
    nullif(regexp_extract(trim(split_part(m, ',', 2), {_WS_CHARS}), '([^\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x{{85}}\\x{{a0}}\\x{{1680}}\\x{{2000}}-\\x{{200a}}\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}]+)$', 1), '') AS v_tok
  FROM s3
),
s5 AS (
  SELECT *,
    CASE WHEN regexp_full_match(t_tok, '{_NUM_RE}') THEN TRY_CAST(t_tok AS DOUBLE) END AS t,
    CASE WHEN regexp_full_match(v_tok, '{_NUM_RE}') THEN TRY_CAST(v_tok AS DOUBLE) END AS v
  FROM s4
),
parsed AS (
  SELECT line_id, file_name, line_no, arrived_at, value,
    CASE
      WHEN s = '' THEN 'blank'
      WHEN NOT ts_ok THEN 'bad_timestamp'
      WHEN ts IS NULL THEN 'bad_calendar'
      WHEN NOT four THEN 'too_few_fields'
      WHEN sid IS NULL THEN 'bad_sensor'
      WHEN NOT one_comma THEN 'bad_metrics'
      WHEN t IS NULL OR (isfinite(t) AND TRY_CAST(t AS FLOAT) IS NULL) THEN 'bad_temperature'
      WHEN lower(v_tok) = 'err' THEN 'vibration_err'
      WHEN v IS NULL OR (isfinite(v) AND TRY_CAST(v AS FLOAT) IS NULL) THEN 'bad_vibration'
    END AS reason,
    strftime(ts, '%Y-%m-%dT%H:%M:%S') || '_' || CAST(sid AS VARCHAR) AS pid,
    f2 AS plevel, sid AS psid, t AS pt, v AS pv, ts AS pts
  FROM s5
),
events AS (
  SELECT line_id, file_name, line_no, arrived_at, value, reason,
    CASE WHEN reason IS NULL THEN pid END AS id,
    CASE WHEN reason IS NULL THEN plevel END AS type_msg,
    CASE WHEN reason IS NULL THEN psid END AS sensor_id,
    CASE WHEN reason IS NULL THEN pt END AS temperature,
    CASE WHEN reason IS NULL THEN pv END AS vibration,
    CASE WHEN reason IS NULL THEN pts END AS ts_utc
  FROM parsed
)"""

PARSE_FAILURE_LOG_SQL = f"""
WITH {PARSED_CTE}
SELECT line_id, file_name, id, type_msg, sensor_id, temperature, vibration, ts_utc, reason FROM events
"""

VALID_READINGS_SQL = f"""
WITH {PARSED_CTE}
SELECT line_id, id, type_msg, sensor_id, temperature, vibration, ts_utc FROM events WHERE reason IS NULL
"""

REJECTED_LOG_LINES_SQL = f"""
WITH {PARSED_CTE}
SELECT line_id, file_name, line_no, value, reason FROM events WHERE reason IS NOT NULL
"""

PARSE_REASON_COUNTS_SQL = f"""
WITH {PARSED_CTE}
SELECT file_name, coalesce(reason, 'accepted') AS outcome, count(*) AS lines
FROM events GROUP BY 1, 2
"""

# Accepted lines of files named *equipment_failure_sensors*.txt.
_RUN_LINES = f"""
WITH {PARSED_CTE},
run_lines AS (
  SELECT * FROM events
  WHERE reason IS NULL
    AND contains(file_name, 'equipment_failure_sensors') AND ends_with(file_name, '.txt')
)"""

CHECK_LEVEL_DOMAIN_SQL = f"""
{_RUN_LINES}
SELECT line_id, file_name, type_msg FROM run_lines WHERE type_msg NOT IN ('ERROR', 'WARNING')
"""

EVENT_KEY_CONFLICTS_SQL = f"""
{_RUN_LINES}
SELECT file_name, id,
       count(*) FILTER (WHERE type_msg = 'ERROR') AS n_error,
       count(*) FILTER (WHERE type_msg = 'WARNING') AS n_warning
FROM run_lines GROUP BY file_name, id
HAVING n_error > 0 AND n_warning > 0
"""

# Run by run, as windows: keep one line per (file, id), drop refused files,
# take each id's first run, drop stored ids.
LOAD_BRONZE_EVENTS_SQL = f"""
{_RUN_LINES},
refused AS (SELECT DISTINCT file_name FROM run_lines WHERE type_msg NOT IN ('ERROR', 'WARNING')),
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY file_name, id
      ORDER BY type_msg <> 'ERROR', type_msg, temperature, vibration) AS k
    FROM run_lines WHERE file_name NOT IN (SELECT file_name FROM refused)
  ) WHERE k = 1
),
first_run AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrived_at, file_name) AS r FROM kept
  ) WHERE r = 1
)
SELECT id, type_msg, sensor_id, CAST(temperature AS FLOAT) AS temperature,
       CAST(vibration AS FLOAT) AS vibration, ts_utc
FROM first_run WHERE id NOT IN (SELECT id FROM event_store)
"""

SEQUENCE_STORED_EVENTS_SQL = """
SELECT id, row_number() OVER (ORDER BY ts_utc, id) AS rn FROM event_store
"""

# One kept line per (file, id): ERROR first, then level text, temperature,
# vibration (NaN sorts last in DuckDB, as in Spark).
_KEPT = f"""
{_RUN_LINES},
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY file_name, id
      ORDER BY type_msg <> 'ERROR', type_msg, temperature, vibration) AS k
    FROM run_lines
  ) WHERE k = 1
)"""

DEDUPE_EVENTS_SQL = f"""
{_KEPT}
SELECT file_name, id, type_msg, sensor_id, temperature, vibration, ts_utc FROM kept
"""

UNSEEN_EVENTS_SQL = f"""
{_KEPT}
SELECT file_name, id, type_msg, sensor_id, temperature, vibration, ts_utc FROM kept
WHERE id NOT IN (SELECT id FROM event_store)
"""

BACKFILL_BRONZE_EVENTS_SQL = f"""
{_RUN_LINES},
refused AS (SELECT DISTINCT file_name FROM run_lines WHERE type_msg NOT IN ('ERROR', 'WARNING')),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id ORDER BY type_msg <> 'ERROR', type_msg, temperature, vibration) AS k
    FROM run_lines WHERE file_name NOT IN (SELECT file_name FROM refused)
  ) WHERE k = 1
)
SELECT id, type_msg, sensor_id, CAST(temperature AS FLOAT) AS temperature,
       CAST(vibration AS FLOAT) AS vibration, ts_utc
FROM best WHERE id NOT IN (SELECT id FROM event_store)
"""

# Replaying the runs: an id kept as ERROR by some run but already stored as a
# WARNING (before the load, or by its first run) is shadowed; report its
# first such run.
SHADOWED_FAILURES_SQL = f"""
{_KEPT},
refused AS (SELECT DISTINCT file_name FROM run_lines WHERE type_msg NOT IN ('ERROR', 'WARNING')),
good AS (SELECT * FROM kept WHERE file_name NOT IN (SELECT file_name FROM refused)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrived_at, file_name) AS run_rank FROM good
),
firsts AS (SELECT id, type_msg AS first_type FROM ranked WHERE run_rank = 1),
shadowed AS (
  SELECT r.*, row_number() OVER (PARTITION BY r.id ORDER BY r.arrived_at, r.file_name) AS s
  FROM ranked r
  JOIN firsts f ON f.id = r.id
  LEFT JOIN event_store e ON e.id = r.id
  WHERE r.type_msg = 'ERROR'
    AND coalesce(e.type_msg, f.first_type) = 'WARNING'
    AND (e.id IS NOT NULL OR r.run_rank > 1)
)
SELECT id, sensor_id, ts_utc, file_name FROM shadowed WHERE s = 1
"""

FILTER_FAILURES_SQL = f"""
WITH {PARSED_CTE}
SELECT line_id, id, sensor_id, temperature, vibration, ts_utc FROM events
WHERE reason IS NULL AND type_msg = 'ERROR'
"""

PROJECT_TO_BRONZE_SCHEMA_SQL = f"""
WITH {PARSED_CTE}
SELECT line_id, id, type_msg, sensor_id, CAST(temperature AS FLOAT) AS temperature,
       CAST(vibration AS FLOAT) AS vibration, ts_utc
FROM events WHERE reason IS NULL
"""

LOAD_PREVIEW_SQL = LOAD_BRONZE_EVENTS_SQL.replace(
    "SELECT id, type_msg, sensor_id, CAST(temperature AS FLOAT) AS temperature,\n       CAST(vibration AS FLOAT) AS vibration, ts_utc\nFROM first_run WHERE id NOT IN (SELECT id FROM event_store)",
    """, inserted AS (
  SELECT file_name, id, type_msg, sensor_id, CAST(temperature AS FLOAT) AS temperature,
         CAST(vibration AS FLOAT) AS vibration, ts_utc,
         row_number() OVER (PARTITION BY file_name ORDER BY id) AS p
  FROM first_run WHERE id NOT IN (SELECT id FROM event_store)
)
SELECT file_name, id, type_msg, sensor_id, temperature, vibration, ts_utc FROM inserted WHERE p <= 50""",
)

# Dimension loads replayed delivery by delivery with a recursive CTE that
# carries the stored keys: the literal run-by-run rule.
_DIMENSIONS = """
eq_docs AS (
  SELECT doc_id, delivered_at, body,
         CASE WHEN json_valid(body) THEN json_type(body) END AS kind
  FROM equipment_json
),
eq_elems AS (
  SELECT doc_id, delivered_at, unnest(CAST(json_extract(body, '$[*]') AS JSON[])) AS e
  FROM eq_docs WHERE kind = 'ARRAY'
  UNION ALL
  SELECT doc_id, delivered_at, CAST(body AS JSON) AS e FROM eq_docs WHERE kind = 'OBJECT'
  UNION ALL
  SELECT doc_id, delivered_at, NULL::JSON AS e FROM eq_docs WHERE kind IS NULL OR kind NOT IN ('ARRAY', 'OBJECT')
),
eq_recs AS (
  SELECT doc_id, delivered_at,
    CASE WHEN json_type(e, '$.equipment_id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(e ->> '$.equipment_id' AS BIGINT) END AS k,
    CASE WHEN json_type(e, '$.name') = 'VARCHAR' THEN e ->> '$.name' END AS v1,
    CASE WHEN json_type(e, '$.group_name') = 'VARCHAR' THEN e ->> '$.group_name' END AS v2
  FROM eq_elems
),
eq_runs AS (
  SELECT d.run_no, d.file_name, list(struct_pack(k := r.k, v1 := r.v1, v2 := r.v2)) FILTER (WHERE r.doc_id IS NOT NULL) AS recs
  FROM (SELECT doc_id, file_name, row_number() OVER (ORDER BY delivered_at, doc_id) AS run_no FROM equipment_json) d
  LEFT JOIN eq_recs r ON r.doc_id = d.doc_id
  GROUP BY d.run_no, d.file_name
),
eq_state AS (
  SELECT 0 AS run_no, NULL::VARCHAR AS file_name, NULL::VARCHAR AS why, []::STRUCT(k BIGINT, v1 VARCHAR, v2 VARCHAR)[] AS stored
  UNION ALL
  SELECT r.run_no, r.file_name,
    CASE WHEN has_null THEN 'null_value' WHEN NOT ok THEN 'duplicate_key' END,
    CASE WHEN ok THEN list_concat(s.stored, fresh) ELSE s.stored END
  FROM eq_state s JOIN (
    SELECT run_no, file_name, coalesce(recs, []) AS recs FROM eq_runs
  ) r ON r.run_no = s.run_no + 1,
  LATERAL (SELECT list_filter(r.recs, lambda x: x.k IS NULL OR NOT list_contains(list_transform(s.stored, lambda y: y.k), x.k)) AS fresh),
  LATERAL (SELECT len(list_filter(fresh, lambda x: x.k IS NULL OR x.v1 IS NULL OR x.v2 IS NULL)) > 0 AS has_null),
  LATERAL (SELECT NOT has_null AND len(list_distinct(list_transform(fresh, lambda x: x.k))) = len(fresh) AS ok)
),
equipment_final AS (
  SELECT u.k AS equipment_id, u.v1 AS name, u.v2 AS group_name
  FROM (SELECT stored FROM eq_state ORDER BY run_no DESC LIMIT 1), LATERAL (SELECT unnest(stored) AS u)
),
se_lines AS (
  SELECT file_name, line_no, string_split(line, ',') AS f
  FROM sensor_csv
  WHERE contains(file_name, 'equipment_sensors') AND ends_with(file_name, '.csv') AND line_no > 1 AND line <> ''
),
se_recs AS (
  SELECT file_name,
    CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS k,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS v1
  FROM se_lines
),
se_runs AS (
  SELECT d.run_no, d.file_name, list(struct_pack(k := r.k, v1 := r.v1)) FILTER (WHERE r.file_name IS NOT NULL) AS recs
  FROM (SELECT file_name, row_number() OVER (ORDER BY file_name) AS run_no FROM (
          SELECT DISTINCT file_name FROM sensor_csv
          WHERE contains(file_name, 'equipment_sensors') AND ends_with(file_name, '.csv'))) d
  LEFT JOIN se_recs r ON r.file_name = d.file_name
  GROUP BY d.run_no, d.file_name
),
se_state AS (
  SELECT 0 AS run_no, NULL::VARCHAR AS file_name, NULL::VARCHAR AS why, []::STRUCT(k BIGINT, v1 BIGINT)[] AS stored
  UNION ALL
  SELECT r.run_no, r.file_name,
    CASE WHEN has_null THEN 'null_value' WHEN NOT ok THEN 'duplicate_key' END,
    CASE WHEN ok THEN list_concat(s.stored, fresh) ELSE s.stored END
  FROM se_state s JOIN (
    SELECT run_no, file_name, coalesce(recs, []) AS recs FROM se_runs
  ) r ON r.run_no = s.run_no + 1,
  LATERAL (SELECT list_filter(r.recs, lambda x: x.k IS NULL OR NOT list_contains(list_transform(s.stored, lambda y: y.k), x.k)) AS fresh),
  LATERAL (SELECT len(list_filter(fresh, lambda x: x.k IS NULL OR x.v1 IS NULL)) > 0 AS has_null),
  LATERAL (SELECT NOT has_null AND len(list_distinct(list_transform(fresh, lambda x: x.k))) = len(fresh) AS ok)
),
sensors_final AS (
  SELECT u.k AS sensor_id, u.v1 AS equipment_id
  FROM (SELECT stored FROM se_state ORDER BY run_no DESC LIMIT 1), LATERAL (SELECT unnest(stored) AS u)
)"""

LOAD_BRONZE_EQUIPMENT_SQL = f"""
WITH RECURSIVE {_DIMENSIONS}
SELECT equipment_id, name, group_name FROM equipment_final
"""

LOAD_BRONZE_SENSORS_SQL = f"""
WITH RECURSIVE {_DIMENSIONS}
SELECT sensor_id, equipment_id FROM sensors_final
"""

# Bronze inserts as CTEs (the same rules as LOAD_BRONZE_EVENTS_SQL).
_BRONZE = f"""{PARSED_CTE},
run_lines AS (
  SELECT * FROM events
  WHERE reason IS NULL
    AND contains(file_name, 'equipment_failure_sensors') AND ends_with(file_name, '.txt')
),
refused AS (SELECT DISTINCT file_name FROM run_lines WHERE type_msg NOT IN ('ERROR', 'WARNING')),
kept_lines AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY file_name, id ORDER BY type_msg <> 'ERROR', type_msg, temperature, vibration) AS k
    FROM run_lines WHERE file_name NOT IN (SELECT file_name FROM refused)
  ) WHERE k = 1
),
first_lines AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrived_at, file_name) AS r FROM kept_lines
  ) WHERE r = 1
),
bronze AS (
  SELECT id, type_msg, sensor_id, temperature, vibration, ts_utc FROM event_store
  UNION ALL
  SELECT id, type_msg, sensor_id, CAST(temperature AS FLOAT), CAST(vibration AS FLOAT), ts_utc
  FROM first_lines WHERE id NOT IN (SELECT id FROM event_store)
)"""

_LAYERS = f"""
WITH RECURSIVE {_BRONZE},
{_DIMENSIONS},
enriched AS (
  SELECT b.id, s.equipment_id, b.sensor_id, e.name, e.group_name, b.type_msg, b.temperature, b.vibration, b.ts_utc
  FROM bronze b
  LEFT JOIN sensors_final s ON s.sensor_id = b.sensor_id
  LEFT JOIN equipment_final e ON e.equipment_id = s.equipment_id
  WHERE b.type_msg = 'ERROR'
),
silver AS (
  SELECT * FROM enriched
  WHERE NOT EXISTS (
    SELECT 1 FROM enriched WHERE equipment_id IS NULL OR name IS NULL OR group_name IS NULL)
),
per_sensor AS (
  SELECT equipment_id, name, group_name, sensor_id, count(*) AS sensor_failures
  FROM silver GROUP BY ALL
),
per_equipment AS (
  SELECT equipment_id, name, group_name, count(*) AS total_failures FROM silver GROUP BY ALL
),
per_group AS (
  SELECT group_name, avg(total_failures) AS avg_failures_per_asset FROM per_equipment GROUP BY group_name
),
gold AS (
  SELECT p.equipment_id, p.name, p.group_name, e.total_failures, g.avg_failures_per_asset,
         p.sensor_id, p.sensor_failures,
         rank() OVER (PARTITION BY p.equipment_id ORDER BY p.sensor_failures DESC) AS sensor_rank_by_equipment,
         rank() OVER (PARTITION BY p.group_name ORDER BY p.sensor_failures DESC) AS sensor_rank_by_equipment_group
  FROM per_sensor p
  JOIN per_equipment e ON e.equipment_id = p.equipment_id
  JOIN per_group g ON g.group_name = p.group_name
)"""

ENRICH_FAILURES_SQL = f"{_LAYERS}\nSELECT * FROM enriched"
LOAD_SILVER_FAILURES_SQL = f"{_LAYERS}\nSELECT * FROM silver"
BUILD_GOLD_SUMMARY_SQL = f"{_LAYERS}\nSELECT * FROM gold"
TOTAL_FAILURES_SQL = f"{_LAYERS}\nSELECT count(*) AS total_failures FROM silver"
FAILURES_BY_EQUIPMENT_SQL = f"{_LAYERS}\nSELECT * FROM per_equipment"
AVG_FAILURES_BY_GROUP_SQL = f"{_LAYERS}\nSELECT * FROM per_group"
FAILURES_BY_SENSOR_SQL = f"{_LAYERS}\nSELECT equipment_id, sensor_id, sensor_failures, group_name FROM per_sensor"
EQUIPMENT_LEADERBOARD_SQL = f"{_LAYERS}\nSELECT DISTINCT equipment_id, name, total_failures FROM gold"
TOP_EQUIPMENT_SQL = f"""{_LAYERS}
SELECT DISTINCT equipment_id, name, total_failures FROM gold
ORDER BY total_failures DESC, equipment_id LIMIT 1"""
TOP_EQUIPMENT_PER_GROUP_SQL = f"""{_LAYERS}
SELECT group_name, name, total_failures FROM (
  SELECT group_name, name, total_failures,
         row_number() OVER (PARTITION BY group_name ORDER BY total_failures DESC, equipment_id) AS r
  FROM (SELECT DISTINCT group_name, equipment_id, name, total_failures FROM gold)
) WHERE r = 1"""
SENSOR_RANKING_REPORT_SQL = f"""{_LAYERS}
SELECT equipment_id, name, group_name, sensor_id, sensor_failures, sensor_rank_by_equipment,
       sensor_rank_by_equipment_group FROM gold"""
EQUIPMENT_WITHOUT_FAILURES_SQL = f"""{_LAYERS}
SELECT * FROM equipment_final WHERE equipment_id NOT IN (SELECT equipment_id FROM silver)"""
UNREGISTERED_SENSORS_SQL = f"""{_LAYERS}
SELECT sensor_id, count(*) AS n_events, count(*) FILTER (WHERE type_msg = 'ERROR') AS n_failures
FROM bronze WHERE sensor_id NOT IN (SELECT sensor_id FROM sensors_final) GROUP BY sensor_id"""

REJECTED_DELIVERIES_SQL = f"""
WITH RECURSIVE {_BRONZE},
{_DIMENSIONS}
SELECT 'equipment' AS kind, file_name, why AS reason FROM eq_state WHERE why IS NOT NULL
UNION ALL
SELECT 'sensors', file_name, why FROM se_state WHERE why IS NOT NULL
UNION ALL
SELECT 'log', file_name, 'bad_level' FROM refused
"""
