-- Exact ROC AUC of the score 1 - EXT_SOURCE_2 against the label, ties counting one half.
WITH scored AS (
  SELECT TARGET, 1 - EXT_SOURCE_2 AS score FROM application_train
  WHERE EXT_SOURCE_2 IS NOT NULL AND NOT isnan(EXT_SOURCE_2)
),
per_score AS (
  SELECT score, count_if(TARGET = 1) AS pos, count_if(TARGET = 0) AS neg FROM scored GROUP BY score
),
running AS (
  SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM per_score
),
totals AS (SELECT sum(pos) AS p, sum(neg) AS n, sum(pos * (below + neg / 2.0)) AS wins FROM running)
SELECT CASE WHEN p = 0 OR n = 0 THEN NULL ELSE CAST(wins AS DOUBLE) / (CAST(p AS DOUBLE) * CAST(n AS DOUBLE)) END AS roc_auc,
       CAST(coalesce(p, 0) AS BIGINT) AS positives, CAST(coalesce(n, 0) AS BIGINT) AS negatives
FROM totals
