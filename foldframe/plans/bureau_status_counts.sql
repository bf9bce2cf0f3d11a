-- Months per bureau credit and status value; a NULL status is a value of its own.
SELECT SK_ID_BUREAU, STATUS, CAST(count(*) AS BIGINT) AS months
FROM bureau_balance
GROUP BY SK_ID_BUREAU, STATUS
