-- Classification report and AUC of the rule "default when EXT_SOURCE_2 < 0.5".
WITH scored AS (
  SELECT TARGET AS y, CASE WHEN EXT_SOURCE_2 < 0.5 THEN 1 ELSE 0 END AS p, 1 - EXT_SOURCE_2 AS score
  FROM application_train WHERE EXT_SOURCE_2 IS NOT NULL AND NOT isnan(EXT_SOURCE_2)
),
counts AS (
  SELECT CAST(count_if(y = 1 AND p = 1) AS DOUBLE) AS tp, CAST(count_if(y = 0 AND p = 1) AS DOUBLE) AS fp,
         CAST(count_if(y = 1 AND p = 0) AS DOUBLE) AS fn, CAST(count_if(y = 0 AND p = 0) AS DOUBLE) AS tn
  FROM scored
),
rates AS (
  SELECT *, tp + fn AS s1, tn + fp AS s0, tp + fn + tn + fp AS total,
         CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1, CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1,
         CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0, CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0
  FROM counts
),
f AS (
  SELECT *, CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
            CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0
  FROM rates
),
per_score AS (SELECT score, count_if(y = 1) AS pos, count_if(y = 0) AS neg FROM scored GROUP BY score),
running AS (
  SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM per_score
),
auc AS (
  SELECT CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
              ELSE CAST(sum(pos * (below + neg / 2.0)) AS DOUBLE) / (CAST(sum(pos) AS DOUBLE) * CAST(sum(neg) AS DOUBLE)) END AS v
  FROM running
)
SELECT t.metric, t.class_label, CAST(t.value AS DOUBLE) AS value
FROM f, LATERAL (VALUES
  ('precision', '0', p0), ('recall', '0', r0), ('f1', '0', f0), ('support', '0', s0),
  ('precision', '1', p1), ('recall', '1', r1), ('f1', '1', f1), ('support', '1', s1),
  ('precision', 'macro avg', (p0 + p1) / 2), ('recall', 'macro avg', (r0 + r1) / 2),
  ('f1', 'macro avg', (f0 + f1) / 2), ('support', 'macro avg', total),
  ('precision', 'weighted avg', CASE WHEN total = 0 THEN 0 ELSE (p0 * s0 + p1 * s1) / total END),
  ('recall', 'weighted avg', CASE WHEN total = 0 THEN 0 ELSE (r0 * s0 + r1 * s1) / total END),
  ('f1', 'weighted avg', CASE WHEN total = 0 THEN 0 ELSE (f0 * s0 + f1 * s1) / total END),
  ('support', 'weighted avg', total),
  ('accuracy', 'all', CASE WHEN total = 0 THEN 0 ELSE (tp + tn) / total END)
) AS t(metric, class_label, value)
UNION ALL
SELECT 'roc_auc', 'all', v FROM auc
