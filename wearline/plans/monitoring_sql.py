"""The monitoring and history jobs' results stated as plain SQL over the input tables."""

from wearline.spec import MART_SENSORS

READING_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) * FROM engine_cycles)
SELECT reading_id, source, engine_id, cycle, row_number() OVER w AS version, ingested_at AS valid_from,
       lead(ingested_at) OVER w AS valid_to, lead(reading_id) OVER w IS NULL AS is_current
FROM r WINDOW w AS (PARTITION BY source, engine_id, cycle ORDER BY ingested_at, reading_id)
"""

FEATURES_ON_ARRIVAL_SQL = """
WITH r AS (
  SELECT DISTINCT ON (reading_id) *, max(cycle) OVER (PARTITION BY source, engine_id) life FROM engine_cycles),
pairs AS (
  SELECT a.reading_id, b.hpc_outlet_temp t, b.physical_core_speed s, b.bypass_ratio y,
         b.ingested_at <= a.ingested_at known, row_number() OVER (all_rows) nth,
         row_number() OVER (PARTITION BY a.reading_id, b.ingested_at <= a.ingested_at
                            ORDER BY b.cycle DESC, b.reading_id DESC) nth_known
  FROM r a JOIN r b ON a.source = b.source AND a.engine_id = b.engine_id
    AND (b.cycle < a.cycle OR b.cycle = a.cycle AND b.reading_id <= a.reading_id)
  WINDOW all_rows AS (PARTITION BY a.reading_id ORDER BY b.cycle DESC, b.reading_id DESC)),
frames AS (
  SELECT reading_id, avg(t) FILTER (known AND nth_known <= 5) hpc_temp_ma_5,
         avg(s) FILTER (known AND nth_known <= 5) core_speed_ma_5,
         avg(y) FILTER (known AND nth_known <= 5) bypass_ratio_ma_5,
         stddev_samp(t) FILTER (known AND nth_known <= 5) hpc_temp_std_5,
         stddev_samp(s) FILTER (known AND nth_known <= 5) core_speed_std_5,
         coalesce(bool_or(NOT known) FILTER (nth <= 5), false) revised
  FROM pairs GROUP BY reading_id)
SELECT reading_id, source, engine_id, cycle, least(life - cycle, 130) target_rul, hpc_outlet_temp,
       physical_core_speed, bypass_ratio, frames.* EXCLUDE (reading_id)
FROM r JOIN frames USING (reading_id)
"""


def _values(table: str) -> str:
    return f"""
  SELECT source, altitude, throttle, mach, sensor, value FROM (
    SELECT source, round(altitude_setting)::BIGINT altitude, round(throttle_resolver_angle)::BIGINT throttle,
           round(mach_number_setting, 2) + 0.0 mach, unnest([{", ".join(f"'{s}'" for s in MART_SENSORS)}]) sensor,
           unnest([{", ".join(MART_SENSORS)}]) "value"
    FROM (SELECT DISTINCT ON (reading_id) * FROM {table}))
  WHERE altitude + throttle + mach IS NOT NULL"""


FLEET_DRIFT_SQL = f"""
WITH f AS ({_values("service_cycles")}),
h AS ({_values("engine_cycles")}),
cells AS (SELECT source, altitude, throttle, mach, sensor, count(value) readings FROM f GROUP BY ALL),
past AS (SELECT altitude, throttle, mach, sensor, count(value) history FROM h GROUP BY ALL),
points AS (
  SELECT source, altitude, throttle, mach, sensor, value, 1 own, 0 old FROM f WHERE value IS NOT NULL
  UNION ALL
  SELECT c.source, altitude, throttle, mach, sensor, h.value, 0, 1
  FROM cells c JOIN h USING (altitude, throttle, mach, sensor) WHERE h.value IS NOT NULL),
upto AS (
  SELECT source, altitude, throttle, mach, sensor, sum(own) OVER w own, sum(old) OVER w old FROM points
  WINDOW w AS (PARTITION BY source, altitude, throttle, mach, sensor ORDER BY value)),
apart AS (
  SELECT source, altitude, throttle, mach, sensor, max(abs(own / readings - old / history)) drift
  FROM upto JOIN cells USING (source, altitude, throttle, mach, sensor)
  JOIN past USING (altitude, throttle, mach, sensor) WHERE readings > 0 AND history > 0 GROUP BY ALL)
SELECT source, altitude, throttle, mach, sensor, readings, coalesce(history, 0) history, drift
FROM cells LEFT JOIN past USING (altitude, throttle, mach, sensor)
LEFT JOIN apart USING (source, altitude, throttle, mach, sensor)
"""

RELEASE_MONITORING_SQL = """
WITH entry AS (
  SELECT upper(trim(name)) n, upper(trim(version)) v,
         arg_min(metrics, seq) m FROM model_registry GROUP BY ALL),
s AS (
  SELECT DISTINCT ON (score_id) upper(trim(model_name)) n, upper(trim(model_version)) v,
         date_trunc('month', scored_at AT TIME ZONE 'UTC')::DATE AS month, label, score
  FROM scored_cycles),
judged AS (
  SELECT s.*, m['threshold'] threshold, m['f2'] registered_f2,
         CASE WHEN m['threshold'] IS NULL THEN score > 0.5 ELSE score >= m['threshold'] END alert
  FROM s LEFT JOIN entry USING (n, v) WHERE score IS NOT NULL AND NOT isnan(score)),
counts AS (
  SELECT n AS name, v AS version, month, threshold, registered_f2, count(*) readings, count(*) FILTER (alert) alerts,
         count(*) FILTER (alert AND label = 1) hits, count(*) FILTER (label = 1) positives
  FROM judged GROUP BY ALL),
quality AS (
  SELECT *, coalesce(hits / nullif(positives, 0), 0) recall, coalesce(hits / nullif(alerts, 0), 0) AS precision,
         coalesce(5 * hits / nullif(4 * positives + alerts, 0), 0) f2 FROM counts)
SELECT name, version, month, threshold, readings, alerts, recall, precision, f2, registered_f2,
       f2 - registered_f2 AS f2_change FROM quality
"""
