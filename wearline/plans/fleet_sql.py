"""The fleet jobs' results stated as plain SQL over the input tables."""

from wearline.spec import MART_SENSORS, SENSORS

HEALTH_TREND_SQL = """
WITH r AS (
  SELECT DISTINCT ON (reading_id) source, engine_id, cycle, reading_id, hpc_outlet_temp t, physical_core_speed s,
         round(altitude_setting) a, round(throttle_resolver_angle) h, round(mach_number_setting, 2) m
  FROM service_cycles),
adjusted AS (
  SELECT *, CASE WHEN a + h + m IS NOT NULL THEN t - avg(t) OVER (PARTITION BY a, h, m) END dt,
         CASE WHEN a + h + m IS NOT NULL THEN s - avg(s) OVER (PARTITION BY a, h, m) END ds,
         row_number() OVER (PARTITION BY source, engine_id ORDER BY cycle DESC, reading_id DESC) back
  FROM r),
trend AS (
  SELECT source, engine_id, max(cycle) last_cycle, count(*) readings,
         CASE WHEN count(DISTINCT cycle) FILTER (dt IS NOT NULL) > 1 THEN regr_slope(dt, cycle) END temp_slope,
         CASE WHEN count(DISTINCT cycle) FILTER (ds IS NOT NULL) > 1 THEN regr_slope(ds, cycle) END speed_slope
  FROM adjusted WHERE back <= 50 GROUP BY source, engine_id)
SELECT *,
  CASE WHEN readings = 50 AND temp_slope IS NOT NULL THEN 1 + (SELECT count(*) FROM trend o
    WHERE o.readings = 50 AND round(o.temp_slope, 6) > round(trend.temp_slope, 6)) END temp_rank,
  CASE WHEN readings = 50 AND speed_slope IS NOT NULL THEN 1 + (SELECT count(*) FROM trend o
    WHERE o.readings = 50 AND round(o.speed_slope, 6) > round(trend.speed_slope, 6)) END speed_rank
FROM trend
"""

SURVIVAL_SQL = """
WITH f AS (SELECT source, engine_id, max(cycle) life FROM engine_cycles GROUP BY ALL),
s AS (SELECT source, engine_id, max(cycle) life FROM service_cycles GROUP BY ALL),
every AS (SELECT life FROM f UNION ALL SELECT life FROM s ANTI JOIN f USING (source, engine_id)),
steps AS (SELECT life AS cycle, (SELECT count(*) FROM every WHERE every.life >= f.life) at_risk, count(*) failures
          FROM f GROUP BY life)
SELECT cycle, at_risk, failures, product(1 - failures / at_risk) OVER (ORDER BY cycle) survival FROM steps
"""

LEAD_TIMES_SQL = """
WITH s AS (SELECT DISTINCT ON (score_id) *, coalesce(score > 0.5 AND NOT isnan(score), false) alert FROM scored_cycles),
f AS (SELECT source, engine_id, max(cycle) failure_cycle FROM s GROUP BY ALL),
a AS (SELECT model_name, model_version, source, engine_id, min(cycle) FILTER (alert AND label = 1) first_alert_cycle,
             count(DISTINCT cycle) FILTER (alert AND label = 0) false_alarms
      FROM s GROUP BY ALL)
SELECT *, failure_cycle - first_alert_cycle lead_cycles, first_alert_cycle IS NULL missed
FROM a JOIN f USING (source, engine_id)
"""

CONDITION_READINGS = """
r AS (
  SELECT DISTINCT ON (reading_id) *, round(altitude_setting) a, round(throttle_resolver_angle) h,
         round(mach_number_setting, 2) m
  FROM engine_cycles)"""

NORMALISED_SENSORS_SQL = f"""
WITH {CONDITION_READINGS}
SELECT reading_id, source, engine_id, cycle, {", ".join(
    f"CASE WHEN a + h + m IS NULL OR {s} IS NULL THEN NULL WHEN min({s}) OVER c = max({s}) OVER c THEN 0 "
    f"ELSE ({s} - avg({s}) OVER c) / stddev_samp({s}) OVER c END AS {s}" for s in MART_SENSORS)}
FROM r WINDOW c AS (PARTITION BY a, h, m)
"""

SENSOR_SCREENING_SQL = f"""
WITH {CONDITION_READINGS},
life AS (SELECT source, engine_id, max(cycle) failure FROM engine_cycles GROUP BY ALL),
long AS (
  SELECT least(failure - cycle, 130) life, a, h, m, unnest([{", ".join(f"'{s}'" for s in SENSORS)}]) sensor,
         unnest([{", ".join(SENSORS)}]) AS value
  FROM r JOIN life USING (source, engine_id) WHERE a + h + m IS NOT NULL),
used AS (
  SELECT sensor, life, value - avg(value) OVER c AS centred FROM long WHERE value IS NOT NULL
  WINDOW c AS (PARTITION BY sensor, a, h, m) QUALIFY min(value) OVER c < max(value) OVER c)
SELECT sensor, count(centred) readings, corr(life, centred) correlation
FROM (SELECT unnest([{", ".join(f"'{s}'" for s in SENSORS)}]) sensor) LEFT JOIN used USING (sensor) GROUP BY sensor
"""
