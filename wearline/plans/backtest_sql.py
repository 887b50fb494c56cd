"""Reference SQL (DuckDB dialect) stating what the backtest jobs return.

Each statement reads the input tables as views under their own names.
"""

_RECORDS = """
WITH records AS (
  SELECT * FROM scored_cycles
  QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY score_id) = 1
), scored AS (
  SELECT * FROM records WHERE score IS NOT NULL AND NOT isnan(score)
)
"""

CONFUSION_AT_DEFAULT_CUT_SQL = _RECORDS + """
, counts AS (
  SELECT model_name, model_version,
    count(*) FILTER (WHERE label = 1 AND score > 0.5) AS tp,
    count(*) FILTER (WHERE label = 0 AND score > 0.5) AS fp,
    count(*) FILTER (WHERE label = 1 AND score <= 0.5) AS fn,
    count(*) FILTER (WHERE label = 0 AND score <= 0.5) AS tn
  FROM scored GROUP BY ALL
), missing AS (
  SELECT model_name, model_version,
    count(*) FILTER (WHERE score IS NULL OR isnan(score)) AS unscored
  FROM records GROUP BY ALL
)
SELECT c.model_name, c.model_version, tp, fp, fn, tn,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fn + fp = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fn + fp) END AS f1,
  CASE WHEN 5 * tp + 4 * fn + fp = 0 THEN 0.0 ELSE 5.0 * tp / (5 * tp + 4 * fn + fp) END AS f2,
  unscored
FROM counts c JOIN missing m USING (model_name, model_version)
"""

CLASS_REPORT_SQL = _RECORDS + """
, c AS (
  SELECT model_name, model_version,
    count(*) FILTER (WHERE label = 1 AND score > 0.5) AS tp,
    count(*) FILTER (WHERE label = 0 AND score > 0.5) AS fp,
    count(*) FILTER (WHERE label = 1 AND score <= 0.5) AS fn,
    count(*) FILTER (WHERE label = 0 AND score <= 0.5) AS tn
  FROM scored GROUP BY ALL
), m AS (
  SELECT *, tp + fp + fn + tn AS total, tn + fp AS s0, tp + fn AS s1,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
    CASE WHEN 2 * tp + fn + fp = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fn + fp) END AS f1,
    CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
    CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
    CASE WHEN 2 * tn + fn + fp = 0 THEN 0.0 ELSE 2.0 * tn / (2 * tn + fn + fp) END AS f0
  FROM c
)
SELECT model_name, model_version, 'Normal' AS row_label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM m
UNION ALL
SELECT model_name, model_version,
  CASE model_name WHEN 'TURBOFAN_EARLY_WARNING' THEN 'Warning' WHEN 'TURBOFAN_CRITICAL_ACTION' THEN 'Critical' ELSE 'Positive' END,
  p1, r1, f1, s1 FROM m
UNION ALL
SELECT model_name, model_version, 'accuracy', NULL, NULL,
  CASE WHEN total = 0 THEN 0.0 ELSE (tp + tn) / total END, total FROM m
UNION ALL
SELECT model_name, model_version, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total FROM m
UNION ALL
SELECT model_name, model_version, 'weighted avg',
  CASE WHEN total = 0 THEN 0.0 ELSE (p0 * s0 + p1 * s1) / total END,
  CASE WHEN total = 0 THEN 0.0 ELSE (r0 * s0 + r1 * s1) / total END,
  CASE WHEN total = 0 THEN 0.0 ELSE (f0 * s0 + f1 * s1) / total END, total FROM m
"""

PR_CURVE_SQL = _RECORDS + """
, per_score AS (
  SELECT model_name, model_version, score,
    count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM scored GROUP BY ALL
), cum AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
    sum(pos) OVER (PARTITION BY model_name, model_version) AS p_all
  FROM per_score
  WINDOW w AS (PARTITION BY model_name, model_version ORDER BY score DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT model_name, model_version, score, tp::BIGINT AS tp, fp::BIGINT AS fp,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN p_all = 0 THEN 0.0 ELSE tp / p_all END AS recall
FROM cum
"""

PR_AREA_SQL = """
WITH curve AS (""" + PR_CURVE_SQL + """
), stepped AS (
  SELECT *,
    coalesce(lag(recall) OVER w, 0.0) AS prev_recall,
    coalesce(lag(precision) OVER w, 1.0) AS prev_precision
  FROM curve
  WINDOW w AS (PARTITION BY model_name, model_version ORDER BY score DESC)
), totals AS (
  SELECT model_name, model_version, count(*) AS rows, count(*) FILTER (WHERE label = 1) AS positives
  FROM (SELECT * FROM scored_cycles
        QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY score_id) = 1)
  WHERE score IS NOT NULL AND NOT isnan(score)
  GROUP BY ALL
)
SELECT s.model_name, s.model_version,
  CASE WHEN max(t.positives) = 0 THEN NULL
       ELSE sum((recall - prev_recall) * (precision + prev_precision) / 2) END AS pr_auc,
  max(t.positives) AS positives, max(t.rows) AS rows
FROM stepped s JOIN totals t USING (model_name, model_version)
GROUP BY ALL
"""

ROC_AREA_SQL = _RECORDS + """
, per_score AS (
  SELECT model_name, model_version, score,
    count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n
  FROM scored GROUP BY ALL
), cum AS (
  SELECT *, coalesce(sum(p) OVER (PARTITION BY model_name, model_version ORDER BY score DESC
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS above
  FROM per_score
)
SELECT model_name, model_version,
  CASE WHEN sum(p) = 0 OR sum(n) = 0 THEN NULL
       ELSE sum(n * (above + p / 2.0)) / (sum(p) * sum(n)) END AS roc_auc,
  sum(p)::BIGINT AS positives, sum(n)::BIGINT AS negatives
FROM cum GROUP BY ALL
"""

THRESHOLD_SWEEP_SQL = _RECORDS + """
, grid AS (SELECT i / 100 AS threshold FROM range(5, 95) g(i)),
groups AS (SELECT DISTINCT model_name, model_version FROM scored),
swept AS (
  SELECT g.model_name, g.model_version, t.threshold,
    count(s.score) FILTER (WHERE s.label = 1 AND s.score >= t.threshold) AS tp,
    count(s.score) FILTER (WHERE s.label = 0 AND s.score >= t.threshold) AS fp,
    count(s.score) FILTER (WHERE s.label = 1 AND s.score < t.threshold) AS fn
  FROM groups g CROSS JOIN grid t
  JOIN scored s ON s.model_name = g.model_name AND s.model_version = g.model_version
  GROUP BY ALL
)
SELECT model_name, model_version, threshold, tp, fp, fn,
  CASE WHEN 5 * tp + 4 * fn + fp = 0 THEN 0.0 ELSE 5.0 * tp / (5 * tp + 4 * fn + fp) END AS f2
FROM swept
"""

BEST_THRESHOLD_SQL = """
WITH sweep AS (""" + THRESHOLD_SWEEP_SQL + """
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY model_name, model_version
    ORDER BY f2 DESC, CASE WHEN f2 = 0 THEN abs(threshold - 0.5) ELSE 0 END, threshold) AS r
  FROM sweep
)
SELECT model_name, model_version, threshold, f2,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision
FROM ranked WHERE r = 1
"""

THRESHOLD_CHANGE_SQL = """
WITH best AS (""" + BEST_THRESHOLD_SQL + """
), old AS (""" + CONFUSION_AT_DEFAULT_CUT_SQL + """
)
SELECT o.model_name, o.model_version, m.metric, 0.5 AS old_threshold, b.threshold AS new_threshold,
  m.old_value, m.new_value, m.new_value - m.old_value AS change
FROM old o JOIN best b USING (model_name, model_version),
LATERAL (VALUES ('f2', o.f2, b.f2), ('recall', o.recall, b.recall),
                ('precision', o.precision, b.precision)) m(metric, old_value, new_value)
"""

TANDEM_DECISION_SQL = _RECORDS + """
, paired AS (
  SELECT model_version, source, engine_id, cycle,
    max(score) FILTER (WHERE model_name = 'TURBOFAN_EARLY_WARNING') AS early,
    max(score) FILTER (WHERE model_name = 'TURBOFAN_CRITICAL_ACTION') AS critical
  FROM scored GROUP BY ALL
), flags AS (
  SELECT model_version, source, engine_id, cycle,
    (early > 0.5)::INT AS early_warning, (critical > 0.5)::INT AS critical_action
  FROM paired WHERE early IS NOT NULL AND critical IS NOT NULL
)
SELECT *, CASE
    WHEN early_warning = 0 AND critical_action = 0 THEN 'normal'
    WHEN early_warning = 1 AND critical_action = 0 THEN 'schedule_maintenance'
    WHEN early_warning = 1 AND critical_action = 1 THEN 'immediate_action'
    ELSE 'anomaly' END AS decision
FROM flags
"""

DECISION_COUNT_SQL = """
WITH d AS (""" + TANDEM_DECISION_SQL + """
), versions AS (SELECT DISTINCT model_version FROM d),
names AS (SELECT * FROM (VALUES ('normal'), ('schedule_maintenance'), ('immediate_action'),
                                ('anomaly')) v(decision))
SELECT v.model_version, n.decision, count(d.decision) AS readings
FROM versions v CROSS JOIN names n
LEFT JOIN d ON d.model_version = v.model_version AND d.decision = n.decision
GROUP BY ALL
"""
