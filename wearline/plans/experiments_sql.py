"""Reference SQL (DuckDB dialect) for the experiment and registry jobs."""

_RUNS = """
runs AS (
  SELECT * FROM experiment_runs
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY run_id) = 1
)"""

BEST_STRATEGY_SQL = f"""
WITH {_RUNS}
SELECT run_id, experiment, target, strategy, ratio, f2,
  coalesce(f2 = max(f2) OVER (PARTITION BY experiment, target), FALSE) AS is_best
FROM runs
"""

CHAMPION_RUNS_SQL = f"""
WITH {_RUNS}
SELECT experiment, target, run_id, strategy, ratio, threshold, f2, recall, precision
FROM runs WHERE f2 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY experiment, target
  ORDER BY f2 DESC, strategy, ratio NULLS FIRST, run_id) = 1
"""

_ACCEPTED = """
keyed AS (
  SELECT *, upper(trim(name)) AS n, upper(trim(version)) AS v FROM model_registry
), accepted AS (
  SELECT *, count(*) OVER (PARTITION BY n, v) - 1 AS refused FROM keyed
  QUALIFY row_number() OVER (PARTITION BY n, v ORDER BY seq) = 1
)"""

REGISTRY_ACCEPTED_SQL = f"""
WITH {_ACCEPTED}
SELECT n AS name, v AS version, entry_id, seq, path, comment, metrics['threshold'] AS threshold,
  refused::BIGINT AS refused
FROM accepted
"""

MODEL_LIST_SQL = f"""
WITH {_ACCEPTED}
SELECT n AS name, arg_max_null(comment, seq) AS comment, count(DISTINCT v) AS versions,
  max(logged_at) AS last_logged_at
FROM accepted GROUP BY n
"""

CRITICAL_MODEL_VERSIONS_SQL = f"""
WITH {_ACCEPTED}
SELECT v AS version, entry_id, seq, path, metrics['threshold'] AS threshold, metrics['f2'] AS f2, logged_at
FROM accepted WHERE n = 'TURBOFAN_CRITICAL_ACTION'
"""

FEATURE_RANKS_SQL = """
WITH e AS (
  SELECT entry_id, unnest(map_keys(importances)) AS feature, unnest(map_values(importances)) AS importance
  FROM model_registry WHERE importances IS NOT NULL
)
SELECT entry_id, feature, importance,
  (row_number() OVER (PARTITION BY entry_id ORDER BY importance, feature))::INT AS rank
FROM e
"""
