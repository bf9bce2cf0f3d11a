WITH loans AS (SELECT SK_ID_PREV, SK_ID_CURR, DAYS_DECISION, CASE WHEN NOT isnan(AMT_CREDIT) THEN AMT_CREDIT END AS credit FROM previous_application),
earlier AS (
  SELECT a.SK_ID_PREV, count(b.SK_ID_PREV) AS n, coalesce(sum(b.credit), 0) AS total
  FROM loans a LEFT JOIN loans b ON a.SK_ID_CURR = b.SK_ID_CURR AND b.DAYS_DECISION < a.DAYS_DECISION GROUP BY 1),
credits AS (
  SELECT a.SK_ID_PREV, count(b.SK_ID_BUREAU) AS n, coalesce(sum(CASE WHEN NOT isnan(AMT_CREDIT_SUM) THEN AMT_CREDIT_SUM END), 0) AS total
  FROM loans a LEFT JOIN bureau b ON a.SK_ID_CURR = b.SK_ID_CURR AND b.DAYS_CREDIT < a.DAYS_DECISION GROUP BY 1),
payments AS (
  SELECT l.SK_ID_CURR, DAYS_ENTRY_PAYMENT AS day, CASE WHEN NOT isnan(AMT_PAYMENT) THEN AMT_PAYMENT END AS amount, DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT AS late
  FROM installments_payments JOIN loans l USING (SK_ID_PREV)),
paid AS (
  SELECT a.SK_ID_PREV, count(p.day) AS n, coalesce(sum(amount), 0) AS total, count_if(coalesce(late, false)) AS late
  FROM loans a LEFT JOIN payments p ON a.SK_ID_CURR = p.SK_ID_CURR AND p.day < a.DAYS_DECISION GROUP BY 1)
SELECT SK_ID_PREV, SK_ID_CURR, DAYS_DECISION,
       CASE WHEN DAYS_DECISION IS NOT NULL THEN e.n END AS earlier_applications,
       CASE WHEN DAYS_DECISION IS NOT NULL THEN e.total END AS earlier_credit,
       CASE WHEN DAYS_DECISION IS NOT NULL THEN c.n END AS bureau_credits,
       CASE WHEN DAYS_DECISION IS NOT NULL THEN c.total END AS bureau_credit_sum,
       CASE WHEN DAYS_DECISION IS NOT NULL THEN p.n END AS payments,
       CASE WHEN DAYS_DECISION IS NOT NULL THEN p.total END AS paid,
       CASE WHEN DAYS_DECISION IS NOT NULL THEN CAST(p.late AS BIGINT) END AS late_payments
FROM loans JOIN earlier e USING (SK_ID_PREV) JOIN credits c USING (SK_ID_PREV) JOIN paid p USING (SK_ID_PREV)
