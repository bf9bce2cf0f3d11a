-- Per applicant with earlier loans: loan-level instalment punctuality rolled up through the loans.
WITH i AS (
  SELECT SK_ID_PREV,
         max(DAYS_INSTALMENT) AS due, max(DAYS_ENTRY_PAYMENT) AS paid_on,
         max(CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE AMT_INSTALMENT END) AS owed,
         sum(CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END) AS paid
  FROM installments_payments WHERE SK_ID_PREV IS NOT NULL
  GROUP BY SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER
),
p AS (SELECT SK_ID_PREV, paid_on - due AS delay, owed, paid FROM i),
per_loan AS (
  SELECT SK_ID_PREV,
         count(*) AS instalments,
         avg(CASE WHEN delay IS NULL THEN NULL WHEN delay > 0 THEN 1.0 ELSE 0.0 END) AS late_share,
         avg(CASE WHEN delay IS NULL THEN NULL WHEN delay > 0 THEN delay ELSE 0 END) AS days_late_mean,
         max(CASE WHEN delay IS NULL THEN NULL WHEN delay > 0 THEN delay ELSE 0 END) AS days_late_max,
         avg(CASE WHEN owed IS NULL OR paid IS NULL THEN NULL WHEN owed - paid > 0.005 THEN 1.0 ELSE 0.0 END) AS underpaid_share,
         coalesce(sum(CASE WHEN owed IS NOT NULL AND paid IS NOT NULL THEN owed - paid END), 0) AS amount_short
  FROM p GROUP BY SK_ID_PREV
)
SELECT a.SK_ID_CURR,
       CAST(count(*) AS BIGINT) AS LOANS,
       CAST(count(l.instalments) AS BIGINT) AS LOANS_WITH_PAYMENTS,
       avg(l.late_share) AS LATE_SHARE_MEAN,
       max(l.late_share) AS LATE_SHARE_MAX,
       avg(l.days_late_mean) AS DAYS_LATE_MEAN_MEAN,
       max(l.days_late_max) AS DAYS_LATE_MAX,
       avg(l.underpaid_share) AS UNDERPAID_SHARE_MEAN,
       CAST(coalesce(sum(l.amount_short), 0) AS DOUBLE) AS AMOUNT_SHORT_SUM
FROM previous_application a LEFT JOIN per_loan l ON a.SK_ID_PREV = l.SK_ID_PREV
WHERE a.SK_ID_CURR IS NOT NULL
GROUP BY a.SK_ID_CURR
