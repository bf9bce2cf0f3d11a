-- Per applicant with bureau credits: active credit count, active debt and credit totals, overdue
-- total and active debt over active credit (NULL when no active credit; NaN is missing).
WITH b AS (
  SELECT SK_ID_CURR, CREDIT_ACTIVE = 'Active' AS active,
         CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END AS debt,
         CASE WHEN isnan(AMT_CREDIT_SUM) THEN NULL ELSE AMT_CREDIT_SUM END AS credit,
         CASE WHEN isnan(AMT_CREDIT_SUM_OVERDUE) THEN NULL ELSE AMT_CREDIT_SUM_OVERDUE END AS overdue
  FROM bureau WHERE SK_ID_CURR IS NOT NULL
),
agg AS (
  SELECT SK_ID_CURR,
         CAST(count(*) AS BIGINT) AS CREDITS,
         CAST(sum(CASE WHEN active THEN 1 ELSE 0 END) AS BIGINT) AS ACTIVE_CREDITS,
         CAST(coalesce(sum(CASE WHEN active THEN debt END), 0) AS DOUBLE) AS ACTIVE_DEBT_SUM,
         CAST(coalesce(sum(CASE WHEN active THEN credit END), 0) AS DOUBLE) AS ACTIVE_CREDIT_SUM,
         CAST(coalesce(sum(overdue), 0) AS DOUBLE) AS OVERDUE_SUM
  FROM b GROUP BY SK_ID_CURR
)
SELECT *, CASE WHEN ACTIVE_CREDIT_SUM = 0 THEN NULL ELSE ACTIVE_DEBT_SUM / ACTIVE_CREDIT_SUM END AS DEBT_TO_CREDIT
FROM agg
