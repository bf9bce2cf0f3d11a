-- Per applicant: loans, unweighted mean of loan mean payments, and the total paid.
WITH per_loan AS (
  SELECT SK_ID_PREV, avg((CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END)) AS m,
         coalesce(sum((CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END)), 0) AS s
  FROM installments_payments WHERE SK_ID_PREV IS NOT NULL GROUP BY SK_ID_PREV
)
SELECT p.SK_ID_CURR, CAST(count(*) AS BIGINT) AS loans, avg(l.m) AS AMT_PAYMENT_MEAN_MEAN,
       CAST(coalesce(sum(l.s), 0) AS DOUBLE) AS AMT_PAYMENT_SUM_SUM
FROM previous_application p LEFT JOIN per_loan l ON p.SK_ID_PREV = l.SK_ID_PREV
WHERE p.SK_ID_CURR IS NOT NULL
GROUP BY p.SK_ID_CURR
