-- The joined flag "some bureau credit is exactly 'Active'" expanded into four indicators.
WITH flag AS (
  SELECT SK_ID_CURR, coalesce(bool_or(CREDIT_ACTIVE IS NOT DISTINCT FROM 'Active'), false) AS f
  FROM bureau
  WHERE SK_ID_CURR IS NOT NULL
  GROUP BY SK_ID_CURR
),
applicants AS (
  SELECT SK_ID_CURR FROM application_train
  UNION ALL
  SELECT SK_ID_CURR FROM application_test
)
SELECT a.SK_ID_CURR,
       coalesce(NOT flag.f, false) AS CREDIT_ACTIVE_Active_ANY_False,
       coalesce(flag.f, false) AS CREDIT_ACTIVE_Active_ANY_True,
       flag.f IS NULL AS CREDIT_ACTIVE_Active_ANY_Missing,
       false AS CREDIT_ACTIVE_Active_ANY_nan
FROM applicants a LEFT JOIN flag ON a.SK_ID_CURR = flag.SK_ID_CURR
