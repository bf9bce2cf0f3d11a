-- Per bureau credit: latest month and its status, worst days-past-due band, overdue months and
-- months since the last overdue month (NULL when never overdue).
WITH agg AS (
  SELECT SK_ID_BUREAU,
         max(MONTHS_BALANCE) AS LATEST_MONTH,
         max(CASE WHEN STATUS IN ('0', '1', '2', '3', '4', '5') THEN CAST(STATUS AS BIGINT) END) AS WORST_BAND,
         CAST(count(DISTINCT CASE WHEN STATUS IN ('1', '2', '3', '4', '5') THEN MONTHS_BALANCE END) AS BIGINT) AS OVERDUE_MONTHS,
         max(CASE WHEN STATUS IN ('1', '2', '3', '4', '5') THEN MONTHS_BALANCE END) AS last_overdue
  FROM bureau_balance
  GROUP BY SK_ID_BUREAU
),
latest AS (
  SELECT DISTINCT b.SK_ID_BUREAU, b.STATUS
  FROM bureau_balance b JOIN agg a
    ON b.SK_ID_BUREAU IS NOT DISTINCT FROM a.SK_ID_BUREAU AND b.MONTHS_BALANCE = a.LATEST_MONTH
)
SELECT a.SK_ID_BUREAU, a.LATEST_MONTH, l.STATUS AS LATEST_STATUS, a.WORST_BAND, a.OVERDUE_MONTHS,
       a.LATEST_MONTH - a.last_overdue AS MONTHS_SINCE_OVERDUE
FROM agg a JOIN latest l ON a.SK_ID_BUREAU IS NOT DISTINCT FROM l.SK_ID_BUREAU
