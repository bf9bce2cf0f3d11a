WITH balances AS (
  SELECT SK_ID_PREV, MONTHS_BALANCE AS month, SK_DPD, 0.0 AS card_balance, 0.0 AS paid FROM pos_cash_balance
  UNION ALL
  SELECT SK_ID_PREV, MONTHS_BALANCE, SK_DPD, CASE WHEN NOT isnan(AMT_BALANCE) THEN AMT_BALANCE END, 0
  FROM (SELECT DISTINCT ON (SK_ID_PREV, MONTHS_BALANCE) * FROM credit_card_balance)
  UNION ALL
  SELECT SK_ID_PREV, CAST(trunc(DAYS_ENTRY_PAYMENT / 30.0) AS BIGINT), NULL, 0, CASE WHEN NOT isnan(AMT_PAYMENT) THEN AMT_PAYMENT END
  FROM installments_payments WHERE DAYS_ENTRY_PAYMENT IS NOT NULL),
rows AS (
  SELECT p.SK_ID_CURR, month, 0 AS credit, 0 AS overdue, SK_DPD, card_balance, paid
  FROM balances JOIN previous_application p USING (SK_ID_PREV)
  UNION ALL
  SELECT b.SK_ID_CURR, MONTHS_BALANCE, 1, CASE WHEN STATUS BETWEEN '1' AND '5' THEN 1 ELSE 0 END, NULL, 0, 0
  FROM (SELECT DISTINCT ON (SK_ID_BUREAU, MONTHS_BALANCE) * FROM bureau_balance) JOIN bureau b USING (SK_ID_BUREAU))
SELECT SK_ID_CURR, month, CAST(sum(credit) AS BIGINT) AS credit_months, CAST(sum(overdue) AS BIGINT) AS overdue_months,
       max(SK_DPD) AS max_days_past_due, CAST(coalesce(sum(card_balance), 0) AS DOUBLE) AS card_balance,
       CAST(coalesce(sum(paid), 0) AS DOUBLE) AS paid
FROM rows WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR, month
