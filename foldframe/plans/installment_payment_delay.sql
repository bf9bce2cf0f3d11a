-- Per earlier loan: punctuality and completeness of instalment payments (NaN amounts are missing).
WITH i AS (
  SELECT SK_ID_PREV,
         max(DAYS_INSTALMENT) AS due, max(DAYS_ENTRY_PAYMENT) AS paid_on,
         max(CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE AMT_INSTALMENT END) AS owed,
         sum(CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END) AS paid
  FROM installments_payments WHERE SK_ID_PREV IS NOT NULL
  GROUP BY SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER
),
p AS (SELECT SK_ID_PREV, paid_on - due AS delay, owed, paid FROM i)
SELECT SK_ID_PREV,
       CAST(count(*) AS BIGINT) AS INSTALMENTS,
       CAST(count(delay) AS BIGINT) AS PAID_INSTALMENTS,
       avg(CASE WHEN delay IS NULL THEN NULL WHEN delay > 0 THEN 1.0 ELSE 0.0 END) AS LATE_SHARE,
       avg(CASE WHEN delay IS NULL THEN NULL WHEN delay > 0 THEN delay ELSE 0 END) AS DAYS_LATE_MEAN,
       max(CASE WHEN delay IS NULL THEN NULL WHEN delay > 0 THEN delay ELSE 0 END) AS DAYS_LATE_MAX,
       avg(CASE WHEN delay IS NULL THEN NULL WHEN delay < 0 THEN -delay ELSE 0 END) AS DAYS_EARLY_MEAN,
       avg(CASE WHEN owed IS NULL OR paid IS NULL THEN NULL WHEN owed - paid > 0.005 THEN 1.0 ELSE 0.0 END) AS UNDERPAID_SHARE,
       CAST(coalesce(sum(CASE WHEN owed IS NOT NULL AND paid IS NOT NULL THEN owed - paid END), 0) AS DOUBLE) AS AMOUNT_SHORT_SUM
FROM p
GROUP BY SK_ID_PREV
