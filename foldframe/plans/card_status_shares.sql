-- Card snapshots per loan and contract status, and their share of the loan's snapshots.
WITH counts AS (
  SELECT SK_ID_PREV, NAME_CONTRACT_STATUS, CAST(count(*) AS BIGINT) AS rows
  FROM credit_card_balance
  GROUP BY SK_ID_PREV, NAME_CONTRACT_STATUS
)
SELECT SK_ID_PREV, NAME_CONTRACT_STATUS, rows,
       CAST(rows AS DOUBLE) / CAST(sum(rows) OVER (PARTITION BY SK_ID_PREV) AS DOUBLE) AS share
FROM counts
