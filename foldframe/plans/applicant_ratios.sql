-- Per stacked applicant: affordability ratios (NULL for a missing or zero denominator; NaN is missing).
WITH stacked AS (
  SELECT SK_ID_CURR, TARGET, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, AMT_GOODS_PRICE, DAYS_EMPLOYED, DAYS_BIRTH
  FROM application_train
  UNION ALL
  SELECT SK_ID_CURR, CAST(NULL AS BIGINT), AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, AMT_GOODS_PRICE, DAYS_EMPLOYED, DAYS_BIRTH
  FROM application_test
),
clean AS (
  SELECT SK_ID_CURR, TARGET,
         CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END AS income,
         CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS credit,
         CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS annuity,
         CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END AS goods,
         DAYS_EMPLOYED, DAYS_BIRTH
  FROM stacked
)
SELECT SK_ID_CURR, TARGET,
       CASE WHEN income = 0 THEN NULL ELSE credit / income END AS CREDIT_TO_INCOME,
       CASE WHEN income = 0 THEN NULL ELSE annuity / income END AS ANNUITY_TO_INCOME,
       CASE WHEN goods = 0 THEN NULL ELSE credit / goods END AS CREDIT_TO_GOODS,
       CASE WHEN credit = 0 THEN NULL ELSE annuity / credit END AS ANNUITY_TO_CREDIT,
       CASE WHEN DAYS_EMPLOYED = 365243 OR DAYS_BIRTH = 0 THEN NULL
            ELSE CAST(DAYS_EMPLOYED AS DOUBLE) / DAYS_BIRTH END AS EMPLOYED_TO_AGE,
       DAYS_EMPLOYED = 365243 AS NOT_EMPLOYED
FROM clean
