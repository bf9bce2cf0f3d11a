-- Per earlier loan: instalment payment summaries.
WITH p AS (
  SELECT *, (CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE AMT_INSTALMENT END) AS inst, (CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END) AS paid
  FROM installments_payments WHERE SK_ID_PREV IS NOT NULL
)
SELECT SK_ID_PREV,
       CAST(count(DISTINCT NUM_INSTALMENT_VERSION) AS BIGINT) AS NUM_INSTALMENT_VERSION_NUNIQUE,
       max(NUM_INSTALMENT_NUMBER) AS NUM_INSTALMENT_NUMBER_MAX, min(NUM_INSTALMENT_NUMBER) AS NUM_INSTALMENT_NUMBER_MIN,
       min(DAYS_INSTALMENT) AS DAYS_INSTALMENT_MIN, max(DAYS_INSTALMENT) AS DAYS_INSTALMENT_MAX,
       avg(DAYS_INSTALMENT) AS DAYS_INSTALMENT_MEAN,
       min(DAYS_ENTRY_PAYMENT) AS DAYS_ENTRY_PAYMENT_MIN, max(DAYS_ENTRY_PAYMENT) AS DAYS_ENTRY_PAYMENT_MAX,
       avg(DAYS_ENTRY_PAYMENT) AS DAYS_ENTRY_PAYMENT_MEAN,
       CAST(coalesce(sum(inst), 0) AS DOUBLE) AS AMT_INSTALMENT_SUM, avg(inst) AS AMT_INSTALMENT_MEAN,
       avg(paid) AS AMT_PAYMENT_MEAN, CAST(coalesce(sum(paid), 0) AS DOUBLE) AS AMT_PAYMENT_SUM
FROM p
GROUP BY SK_ID_PREV
