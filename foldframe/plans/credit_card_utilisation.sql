-- Per card loan: balance over limit across distinct monthly snapshots (NaN is missing).
WITH m AS (
  SELECT DISTINCT SK_ID_PREV, MONTHS_BALANCE,
         CASE WHEN isnan(AMT_BALANCE) THEN NULL ELSE AMT_BALANCE END AS balance,
         CASE WHEN isnan(AMT_CREDIT_LIMIT_ACTUAL) THEN NULL ELSE AMT_CREDIT_LIMIT_ACTUAL END AS lim
  FROM credit_card_balance WHERE SK_ID_PREV IS NOT NULL
)
SELECT SK_ID_PREV,
       CAST(count(*) AS BIGINT) AS MONTHS,
       avg(CASE WHEN lim > 0 THEN balance / lim END) AS UTILISATION_MEAN,
       max(CASE WHEN lim > 0 THEN balance / lim END) AS UTILISATION_MAX,
       CAST(sum(CASE WHEN lim > 0 AND balance > lim THEN 1 ELSE 0 END) AS BIGINT) AS MONTHS_OVER_LIMIT
FROM m
GROUP BY SK_ID_PREV
