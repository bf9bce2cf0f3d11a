-- Days-past-due summaries of balances and cards per earlier loan; card names suffixed _CC.
WITH pos AS (
  SELECT SK_ID_PREV, avg(SK_DPD) AS SK_DPD_MEAN, CAST(coalesce(sum(SK_DPD), 0) AS BIGINT) AS SK_DPD_SUM,
         avg(SK_DPD_DEF) AS SK_DPD_DEF_MEAN, CAST(coalesce(sum(SK_DPD_DEF), 0) AS BIGINT) AS SK_DPD_DEF_SUM
  FROM pos_cash_balance WHERE SK_ID_PREV IS NOT NULL GROUP BY SK_ID_PREV
),
card AS (
  SELECT SK_ID_PREV, avg(SK_DPD) AS SK_DPD_MEAN, CAST(coalesce(sum(SK_DPD), 0) AS BIGINT) AS SK_DPD_SUM,
         avg(SK_DPD_DEF) AS SK_DPD_DEF_MEAN, CAST(coalesce(sum(SK_DPD_DEF), 0) AS BIGINT) AS SK_DPD_DEF_SUM
  FROM credit_card_balance WHERE SK_ID_PREV IS NOT NULL GROUP BY SK_ID_PREV
)
SELECT p.SK_ID_PREV, pos.SK_DPD_MEAN, pos.SK_DPD_SUM, pos.SK_DPD_DEF_MEAN, pos.SK_DPD_DEF_SUM,
       card.SK_DPD_MEAN AS SK_DPD_MEAN_CC, card.SK_DPD_SUM AS SK_DPD_SUM_CC,
       card.SK_DPD_DEF_MEAN AS SK_DPD_DEF_MEAN_CC, card.SK_DPD_DEF_SUM AS SK_DPD_DEF_SUM_CC
FROM previous_application p
LEFT JOIN pos ON p.SK_ID_PREV = pos.SK_ID_PREV
LEFT JOIN card ON p.SK_ID_PREV = card.SK_ID_PREV
