-- Per parent link: all child rows, rows with a NULL key, rows pointing at no parent, linked rows.
WITH applicants AS (
  SELECT SK_ID_CURR AS k FROM application_train UNION SELECT SK_ID_CURR FROM application_test
),
credits AS (SELECT DISTINCT SK_ID_BUREAU AS k FROM bureau),
loans AS (SELECT DISTINCT SK_ID_PREV AS k FROM previous_application),
links AS (
  SELECT 'bureau' AS child_table, 'SK_ID_CURR' AS child_column, c.SK_ID_CURR AS k, p.k AS parent
  FROM bureau c LEFT JOIN applicants p ON c.SK_ID_CURR = p.k
  UNION ALL
  SELECT 'previous_application', 'SK_ID_CURR', c.SK_ID_CURR, p.k
  FROM previous_application c LEFT JOIN applicants p ON c.SK_ID_CURR = p.k
  UNION ALL
  SELECT 'bureau_balance', 'SK_ID_BUREAU', c.SK_ID_BUREAU, p.k
  FROM bureau_balance c LEFT JOIN credits p ON c.SK_ID_BUREAU = p.k
  UNION ALL
  SELECT 'pos_cash_balance', 'SK_ID_PREV', c.SK_ID_PREV, p.k
  FROM pos_cash_balance c LEFT JOIN loans p ON c.SK_ID_PREV = p.k
  UNION ALL
  SELECT 'installments_payments', 'SK_ID_PREV', c.SK_ID_PREV, p.k
  FROM installments_payments c LEFT JOIN loans p ON c.SK_ID_PREV = p.k
  UNION ALL
  SELECT 'credit_card_balance', 'SK_ID_PREV', c.SK_ID_PREV, p.k
  FROM credit_card_balance c LEFT JOIN loans p ON c.SK_ID_PREV = p.k
)
SELECT child_table, child_column,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(k IS NULL) AS BIGINT) AS null_key_rows,
       CAST(count_if(k IS NOT NULL AND parent IS NULL) AS BIGINT) AS orphan_rows,
       CAST(count_if(parent IS NOT NULL) AS BIGINT) AS linked_rows
FROM links
GROUP BY child_table, child_column
