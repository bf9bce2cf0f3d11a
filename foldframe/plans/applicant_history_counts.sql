-- Per stacked applicant: how much history each table holds, reached through the keys.
WITH applicants AS (
  SELECT SK_ID_CURR FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test
),
months AS (SELECT SK_ID_BUREAU, count(*) AS m FROM bureau_balance GROUP BY SK_ID_BUREAU),
per_bureau AS (
  SELECT b.SK_ID_CURR, count(*) AS credits, coalesce(sum(months.m), 0) AS months
  FROM bureau b LEFT JOIN months ON b.SK_ID_BUREAU = months.SK_ID_BUREAU
  WHERE b.SK_ID_CURR IS NOT NULL GROUP BY b.SK_ID_CURR
),
pos AS (SELECT SK_ID_PREV, count(*) AS n FROM pos_cash_balance GROUP BY SK_ID_PREV),
inst AS (SELECT SK_ID_PREV, count(*) AS n FROM installments_payments GROUP BY SK_ID_PREV),
card AS (SELECT SK_ID_PREV, count(*) AS n FROM credit_card_balance GROUP BY SK_ID_PREV),
per_prev AS (
  SELECT p.SK_ID_CURR, count(*) AS loans, coalesce(sum(pos.n), 0) AS pos_n,
         coalesce(sum(inst.n), 0) AS inst_n, coalesce(sum(card.n), 0) AS card_n
  FROM previous_application p
  LEFT JOIN pos ON p.SK_ID_PREV = pos.SK_ID_PREV
  LEFT JOIN inst ON p.SK_ID_PREV = inst.SK_ID_PREV
  LEFT JOIN card ON p.SK_ID_PREV = card.SK_ID_PREV
  GROUP BY p.SK_ID_CURR
)
SELECT a.SK_ID_CURR,
       CAST(coalesce(b.credits, 0) AS BIGINT) AS bureau_credits,
       CAST(coalesce(b.months, 0) AS BIGINT) AS bureau_months,
       CAST(coalesce(p.loans, 0) AS BIGINT) AS previous_applications,
       CAST(coalesce(p.pos_n, 0) AS BIGINT) AS pos_months,
       CAST(coalesce(p.inst_n, 0) AS BIGINT) AS instalment_payments,
       CAST(coalesce(p.card_n, 0) AS BIGINT) AS card_months
FROM applicants a
LEFT JOIN per_bureau b ON a.SK_ID_CURR = b.SK_ID_CURR
LEFT JOIN per_prev p ON a.SK_ID_CURR = p.SK_ID_CURR
