-- Bureau features on every stacked applicant, gaps filled with all-applicant means, status flag expanded.
WITH applicants AS (SELECT SK_ID_CURR FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test),
bb AS (SELECT SK_ID_BUREAU, min(MONTHS_BALANCE) AS mn, count(*) AS sz, count_if(STATUS IS NULL) AS ns,
              bool_or(STATUS IS NULL) AS na
       FROM bureau_balance GROUP BY SK_ID_BUREAU),
b AS (SELECT b.SK_ID_CURR, min(bb.mn) AS MONTHS_BALANCE_MIN_MIN, count(*) AS MONTHS_BALANCE_SIZE_SIZE,
             coalesce(sum(bb.ns), 0) AS STATUS_nan_SUM_SUM, coalesce(sum((CASE WHEN isnan(AMT_CREDIT_SUM) THEN NULL ELSE AMT_CREDIT_SUM END)), 0) AS AMT_CREDIT_SUM_SUM,
             avg((CASE WHEN isnan(AMT_CREDIT_SUM) THEN NULL ELSE AMT_CREDIT_SUM END)) AS AMT_CREDIT_SUM_MEAN, avg(DAYS_CREDIT) AS DAYS_CREDIT_MEAN,
             coalesce(bool_or(bb.na), false) AS flag
      FROM bureau b LEFT JOIN bb ON b.SK_ID_BUREAU = bb.SK_ID_BUREAU
      WHERE b.SK_ID_CURR IS NOT NULL GROUP BY b.SK_ID_CURR),
j AS (SELECT a.SK_ID_CURR, b.* EXCLUDE (SK_ID_CURR) FROM applicants a LEFT JOIN b ON a.SK_ID_CURR = b.SK_ID_CURR)
SELECT SK_ID_CURR,
  CAST(coalesce(MONTHS_BALANCE_MIN_MIN, avg(MONTHS_BALANCE_MIN_MIN) OVER ()) AS DOUBLE) AS MONTHS_BALANCE_MIN_MIN,
  CAST(coalesce(MONTHS_BALANCE_SIZE_SIZE, avg(MONTHS_BALANCE_SIZE_SIZE) OVER ()) AS DOUBLE) AS MONTHS_BALANCE_SIZE_SIZE,
  CAST(coalesce(STATUS_nan_SUM_SUM, avg(STATUS_nan_SUM_SUM) OVER ()) AS DOUBLE) AS STATUS_nan_SUM_SUM,
  CAST(coalesce(AMT_CREDIT_SUM_SUM, avg(AMT_CREDIT_SUM_SUM) OVER ()) AS DOUBLE) AS AMT_CREDIT_SUM_SUM,
  CAST(coalesce(AMT_CREDIT_SUM_MEAN, avg(AMT_CREDIT_SUM_MEAN) OVER ()) AS DOUBLE) AS AMT_CREDIT_SUM_MEAN,
  CAST(coalesce(DAYS_CREDIT_MEAN, avg(DAYS_CREDIT_MEAN) OVER ()) AS DOUBLE) AS DAYS_CREDIT_MEAN,
  coalesce(NOT flag, false) AS STATUS_nan_ANY_ANY_False, coalesce(flag, false) AS STATUS_nan_ANY_ANY_True,
  flag IS NULL AS STATUS_nan_ANY_ANY_Missing, false AS STATUS_nan_ANY_ANY_nan
FROM j
