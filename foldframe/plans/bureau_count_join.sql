-- Bureau credit count and credit total per stacked applicant; NULL without bureau rows.
WITH per_applicant AS (
  SELECT SK_ID_CURR, CAST(count(*) AS BIGINT) AS BUREAU_ROWS,
         CAST(coalesce(sum((CASE WHEN isnan(AMT_CREDIT_SUM) THEN NULL ELSE AMT_CREDIT_SUM END)), 0) AS DOUBLE) AS AMT_CREDIT_SUM_SUM
  FROM bureau
  WHERE SK_ID_CURR IS NOT NULL
  GROUP BY SK_ID_CURR
),
applicants AS (
  SELECT SK_ID_CURR FROM application_train
  UNION ALL
  SELECT SK_ID_CURR FROM application_test
)
SELECT a.SK_ID_CURR, p.BUREAU_ROWS, p.AMT_CREDIT_SUM_SUM
FROM applicants a LEFT JOIN per_applicant p ON a.SK_ID_CURR = p.SK_ID_CURR
