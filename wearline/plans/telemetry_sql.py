"""Reference SQL (DuckDB dialect) stating what the telemetry jobs return."""

from wearline.spec import MEASURES

DISTINCT_READINGS = """
readings AS (
  SELECT * FROM engine_cycles
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY reading_id) = 1
)"""

FEATURE_TABLE_SQL = f"""
WITH {DISTINCT_READINGS}
SELECT reading_id, source, engine_id, cycle,
  least(max(cycle) OVER (PARTITION BY source, engine_id) - cycle, 130) AS target_rul,
  hpc_outlet_temp, physical_core_speed, bypass_ratio,
  avg(hpc_outlet_temp) OVER w AS hpc_temp_ma_5,
  avg(physical_core_speed) OVER w AS core_speed_ma_5,
  avg(bypass_ratio) OVER w AS bypass_ratio_ma_5,
  stddev_samp(hpc_outlet_temp) OVER w AS hpc_temp_std_5,
  stddev_samp(physical_core_speed) OVER w AS core_speed_std_5
FROM readings
WINDOW w AS (PARTITION BY source, engine_id ORDER BY cycle, reading_id
             ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

LABELLED_FEATURES_SQL = f"""
SELECT *, (target_rul <= 50)::INT AS early_warning, (target_rul <= 15)::INT AS critical_action
FROM ({FEATURE_TABLE_SQL})
"""

LIFESPAN_MART_SQL = f"""
WITH {DISTINCT_READINGS}, life AS (
  SELECT *, max(cycle) OVER (PARTITION BY source, engine_id) AS max_cycle FROM readings
)
SELECT reading_id, source, engine_id, cycle, max_cycle, max_cycle - cycle AS linear_rul,
  CASE WHEN max_cycle - cycle > 130 THEN 130 ELSE max_cycle - cycle END AS piecewise_rul,
  hpc_outlet_temp, lpt_outlet_temp, bypass_duct_pressure, physical_core_speed,
  static_pressure_hpc_outlet, ratio_fuel_flow_ps30, bypass_ratio, bleed_enthalpy,
  hpt_coolant_bleed, lpt_coolant_bleed
FROM life
"""

FACT_TABLE_SQL = f"""
WITH {DISTINCT_READINGS}
SELECT reading_id, source, engine_id, cycle, {", ".join(MEASURES)}, ingested_at FROM readings
"""

ENGINE_DIMENSION_SQL = "SELECT DISTINCT source, engine_id FROM engine_cycles"

FLEET_COUNTS_SQL = """
SELECT count(*) AS rows, count(DISTINCT reading_id) AS readings,
  count(DISTINCT (source, engine_id)) AS engines, count(DISTINCT engine_id) AS engine_ids,
  count(DISTINCT source) AS sources
FROM engine_cycles
"""

ENGINE_LIFESPANS_SQL = f"""
WITH {DISTINCT_READINGS}
SELECT source, engine_id, max(cycle) AS lifespan,
  CASE WHEN max(cycle) > 0 AND max(cycle) <= 200 THEN 'short'
       WHEN max(cycle) > 200 AND max(cycle) <= 300 THEN 'medium'
       WHEN max(cycle) > 300 AND max(cycle) <= 400 THEN 'long'
       WHEN max(cycle) > 400 AND max(cycle) <= 600 THEN 'very_long' END AS lifespan_bucket,
  count(*) AS readings
FROM readings GROUP BY source, engine_id
"""

LABEL_COUNTS_SQL = f"""
WITH f AS ({LABELLED_FEATURES_SQL})
SELECT 'early_warning' AS target, sum(early_warning)::BIGINT AS positives, count(*) AS total,
  100.0 * sum(early_warning) / count(*) AS positive_pct FROM f
UNION ALL
SELECT 'critical_action', sum(critical_action)::BIGINT, count(*), 100.0 * sum(critical_action) / count(*) FROM f
"""

CLASS_WEIGHT_SQL = f"""
WITH f AS ({LABELLED_FEATURES_SQL})
SELECT 'early_warning' AS target, sum(early_warning)::BIGINT AS positives,
  (count(*) - sum(early_warning))::BIGINT AS negatives,
  CASE WHEN sum(early_warning) = 0 THEN NULL
       ELSE (count(*) - sum(early_warning)) / sum(early_warning) END AS pos_weight FROM f
UNION ALL
SELECT 'critical_action', sum(critical_action)::BIGINT, (count(*) - sum(critical_action))::BIGINT,
  CASE WHEN sum(critical_action) = 0 THEN NULL
       ELSE (count(*) - sum(critical_action)) / sum(critical_action) END FROM f
"""

ID_COLLISIONS_SQL = f"""
WITH {DISTINCT_READINGS}
SELECT engine_id, count(DISTINCT source) AS sources, count(*) AS readings
FROM readings GROUP BY engine_id HAVING count(DISTINCT source) >= 2
"""

DUPLICATE_CYCLES_SQL = """
SELECT source, engine_id, cycle, count(*) AS rows, count(DISTINCT reading_id) AS readings,
  count(DISTINCT reading_id) > 1 AS corrected
FROM engine_cycles GROUP BY source, engine_id, cycle HAVING count(*) > 1
"""

MERGED_ID_DRIFT_SQL = f"""
WITH {DISTINCT_READINGS}, own AS (
  SELECT source, engine_id, max(cycle) AS own_max_cycle, count(*) AS readings
  FROM readings GROUP BY source, engine_id
), merged AS (
  SELECT engine_id, max(cycle) AS merged_max_cycle FROM readings GROUP BY engine_id
)
SELECT source, engine_id, own_max_cycle, merged_max_cycle, readings,
  merged_max_cycle - own_max_cycle AS rul_inflation
FROM own JOIN merged USING (engine_id) WHERE merged_max_cycle > own_max_cycle
"""

RESAMPLE_COUNTS_SQL = f"""
WITH f AS ({LABELLED_FEATURES_SQL}),
pn AS (SELECT sum(critical_action)::BIGINT AS p, (count(*) - sum(critical_action))::BIGINT AS n FROM f),
plans AS (
  SELECT 'unweighted' AS strategy, NULL::INT AS ratio, p AS positives, n AS negatives, TRUE AS feasible FROM pn
  UNION ALL
  SELECT 'smote', NULL::INT, CASE WHEN n > p THEN n ELSE p END, n, TRUE FROM pn
  UNION ALL
  SELECT 'undersample', r::INT,
    CASE WHEN r * p <= n THEN p END, CASE WHEN r * p <= n THEN r * p END, r * p <= n
  FROM pn, (VALUES (1), (3), (6), (8), (10)) v(r)
)
SELECT strategy, ratio, positives, negatives, positives + negatives AS total,
  CASE WHEN positives = 0 THEN NULL ELSE negatives // positives END AS neg_per_pos, feasible
FROM plans
"""

DAILY_MERGE_SQL = """
WITH dated AS (SELECT reading_id, (ingested_at AT TIME ZONE 'UTC')::DATE AS ingest_date FROM engine_cycles),
first_seen AS (SELECT reading_id, min(ingest_date) AS ingest_date FROM dated GROUP BY reading_id),
delivered AS (SELECT ingest_date, count(*) AS batch_rows FROM dated GROUP BY ingest_date),
inserted AS (SELECT ingest_date, count(*) AS inserted FROM first_seen GROUP BY ingest_date)
SELECT d.ingest_date, d.batch_rows, coalesce(i.inserted, 0) AS inserted,
  d.batch_rows - coalesce(i.inserted, 0) AS already_present
FROM delivered d LEFT JOIN inserted i USING (ingest_date)
"""

STREAMED_FEATURES_SQL = f"SELECT * EXCLUDE (target_rul) FROM ({FEATURE_TABLE_SQL})"
