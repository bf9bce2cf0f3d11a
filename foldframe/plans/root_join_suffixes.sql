-- Annuity columns after joining bureau, then earlier-application summaries, to every applicant.
WITH applicants AS (
  SELECT SK_ID_CURR, (CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) AS AMT_ANNUITY FROM application_train
  UNION ALL
  SELECT SK_ID_CURR, (CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) FROM application_test
),
b AS (
  SELECT SK_ID_CURR, CAST(coalesce(sum(a), 0) AS DOUBLE) AS AMT_ANNUITY_SUM, avg(a) AS AMT_ANNUITY_MEAN
  FROM (SELECT SK_ID_CURR, (CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) AS a FROM bureau WHERE SK_ID_CURR IS NOT NULL)
  GROUP BY SK_ID_CURR
),
p AS (
  SELECT SK_ID_CURR, avg(a) AS AMT_ANNUITY_MEAN_bureau, median(a) AS AMT_ANNUITY_MEDIAN
  FROM (SELECT SK_ID_CURR, (CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) AS a FROM previous_application WHERE SK_ID_CURR IS NOT NULL)
  GROUP BY SK_ID_CURR
)
SELECT a.SK_ID_CURR, a.AMT_ANNUITY, b.AMT_ANNUITY_SUM, b.AMT_ANNUITY_MEAN, p.AMT_ANNUITY_MEAN_bureau, p.AMT_ANNUITY_MEDIAN
FROM applicants a
LEFT JOIN b ON a.SK_ID_CURR = b.SK_ID_CURR
LEFT JOIN p ON a.SK_ID_CURR = p.SK_ID_CURR
