"""Reference SQL (DuckDB dialect) stating what the ingest jobs return."""

from wearline.spec import PHYSICAL_FIELDS, RAW_FIELDS

_FIELDS = ",\n  ".join(
    f"nullif(string_split(line, ' ')[{i + 1}], '') AS {name}" for i, name in enumerate(RAW_FIELDS))

_TRAIN = r"regexp_full_match(source, '.*train_FD.*\.txt\.gz')"

POSITIONAL_FIELDS_SQL = f"""
SELECT source, line_no,
  {_FIELDS}
FROM log_lines WHERE line <> ''
"""

TRAIN_LINES_SQL = f"SELECT * FROM log_lines WHERE {_TRAIN}"

RAW_TRAIN_SQL = f"""
SELECT source, line_no,
  {_FIELDS}
FROM log_lines WHERE line <> '' AND {_TRAIN}
"""


def _bad(raw: str) -> str:
    pattern = r"[+-]?[0-9]+" if raw in ("id", "cycle") else r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
    return f"({raw} IS NOT NULL AND NOT regexp_full_match({raw}, '{pattern}'))"


_ANY_BAD = " OR ".join(_bad(r) for r in RAW_FIELDS)
_TYPED = ",\n  ".join(
    f"TRY_CAST({raw} AS {'BIGINT' if raw in ('id', 'cycle') else 'DOUBLE'}) AS {phys}"
    for raw, phys in zip(RAW_FIELDS, PHYSICAL_FIELDS))

STAGING_ROWS_SQL = f"""
WITH raw AS ({RAW_TRAIN_SQL})
SELECT source, line_no,
  {_TYPED}
FROM raw WHERE NOT ({_ANY_BAD})
"""

_BAD_LIST = ", ".join(f"CASE WHEN {_bad(r)} THEN {{'name': '{r}', 'value': {r}}} END" for r in RAW_FIELDS)

QUARANTINE_SQL = f"""
WITH raw AS ({RAW_TRAIN_SQL}),
flagged AS (SELECT source, line_no, list_filter([{_BAD_LIST}], lambda x: x IS NOT NULL) AS bad FROM raw)
SELECT source, line_no, bad[1].name AS first_bad_field, bad[1].value AS bad_value,
  len(bad)::INT AS bad_fields
FROM flagged WHERE len(bad) > 0
"""

LANDED_PER_SOURCE_SQL = """
SELECT source, count(*) AS lines, sum(octet_length(encode(line)) + 1)::BIGINT AS bytes
FROM log_lines GROUP BY source
"""

ARCHIVE_MANIFEST_SQL = """
SELECT archive_id, path, string_split(path, '/')[-1] AS file_name, octet_length(content)::BIGINT AS bytes
FROM log_archives
"""

_STAGED_KEYED = f"SELECT * FROM ({STAGING_ROWS_SQL}) WHERE engine_id IS NOT NULL AND cycle IS NOT NULL"

STAGED_FEATURES_SQL = f"""
WITH s AS ({_STAGED_KEYED})
SELECT source, line_no, engine_id, cycle,
  least(max(cycle) OVER (PARTITION BY source, engine_id) - cycle, 130) AS target_rul,
  hpc_outlet_temp, physical_core_speed, bypass_ratio,
  avg(hpc_outlet_temp) OVER w AS hpc_temp_ma_5,
  avg(physical_core_speed) OVER w AS core_speed_ma_5,
  avg(bypass_ratio) OVER w AS bypass_ratio_ma_5,
  stddev_samp(hpc_outlet_temp) OVER w AS hpc_temp_std_5,
  stddev_samp(physical_core_speed) OVER w AS core_speed_std_5
FROM s
WINDOW w AS (PARTITION BY source, engine_id ORDER BY cycle, line_no
             ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

LAYER_COUNTS_SQL = f"""
WITH raw AS ({RAW_TRAIN_SQL}),
stg AS ({STAGING_ROWS_SQL}),
keyed AS ({_STAGED_KEYED})
SELECT 'raw' AS layer, 'raw_train' AS table_name, (SELECT count(*) FROM raw) AS rows
UNION ALL SELECT 'staging', 'stg_telemetry', (SELECT count(*) FROM stg)
UNION ALL SELECT 'staging', 'stg_quarantine', (SELECT count(*) FROM raw) - (SELECT count(*) FROM stg)
UNION ALL SELECT 'core', 'dim_engine', (SELECT count(*) FROM (SELECT DISTINCT source, engine_id FROM keyed))
UNION ALL SELECT 'core', 'fct_telemetry', (SELECT count(*) FROM keyed)
UNION ALL SELECT 'marts', 'mart_engine_lifespan', (SELECT count(*) FROM keyed)
UNION ALL SELECT 'feature_store', 'fs_predictive_features', (SELECT count(*) FROM keyed)
"""

STAGING_SCHEMA_SQL = """
SELECT * FROM (VALUES (1, 'source', 'string'), (2, 'line_no', 'bigint'), (3, 'engine_id', 'bigint'),
  (4, 'cycle', 'bigint')) v(position, column_name, data_type)
UNION ALL
SELECT 4 + i, name, 'double' FROM (SELECT unnest(range(1, 25)) AS i,
  unnest(['altitude_setting', 'mach_number_setting', 'throttle_resolver_angle', 'fan_inlet_temp',
          'lpc_outlet_temp', 'hpc_outlet_temp', 'lpt_outlet_temp', 'fan_inlet_pressure',
          'bypass_duct_pressure', 'hpc_outlet_pressure', 'physical_fan_speed', 'physical_core_speed',
          'engine_pressure_ratio', 'static_pressure_hpc_outlet', 'ratio_fuel_flow_ps30',
          'corrected_fan_speed', 'corrected_core_speed', 'bypass_ratio', 'burner_fuel_air_ratio',
          'bleed_enthalpy', 'demanded_fan_speed', 'demanded_corrected_fan_speed',
          'hpt_coolant_bleed', 'lpt_coolant_bleed']) AS name)
"""
