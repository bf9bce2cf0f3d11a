WITH counted AS (
  SELECT *, row_number() OVER (PARTITION BY PAYMENT_ID ORDER BY RECEIVED_AT) AS delivery
  FROM payment_messages
  WHERE SK_ID_PREV IS NOT NULL AND PAID_AT IS NOT NULL AND AMT_PAYMENT IS NOT NULL AND NOT isnan(AMT_PAYMENT)
    AND PAID_AT <= RECEIVED_AT AND RECEIVED_AT <= PAID_AT + INTERVAL 72 HOURS)
SELECT SK_ID_PREV, CAST(PAID_AT AS DATE) AS PAID_DATE, count(*) AS payments, sum(AMT_PAYMENT) AS AMT_PAYMENT_SUM
FROM counted
WHERE delivery = 1
GROUP BY ALL
