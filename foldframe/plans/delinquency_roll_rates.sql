-- Moves between monthly payment statuses of bureau credits; copied months count once.
WITH m AS (SELECT DISTINCT SK_ID_BUREAU, MONTHS_BALANCE, STATUS FROM bureau_balance),
moves AS (
  SELECT a.STATUS AS from_status, b.STATUS AS to_status, count(*) AS moves
  FROM m a JOIN m b ON a.SK_ID_BUREAU = b.SK_ID_BUREAU AND b.MONTHS_BALANCE = a.MONTHS_BALANCE + 1
  GROUP BY ALL
)
SELECT from_status, to_status, CAST(moves AS BIGINT) AS moves,
       moves / sum(moves) OVER (PARTITION BY from_status) AS share
FROM moves
