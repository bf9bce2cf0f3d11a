-- Per applicant: credit extremes, total, mean and exact median; loan count; statuses; insurance.
WITH prev AS (SELECT *, (CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END) AS credit FROM previous_application)
SELECT SK_ID_CURR, min(credit) AS AMT_CREDIT_MIN, max(credit) AS AMT_CREDIT_MAX,
       CAST(coalesce(sum(credit), 0) AS DOUBLE) AS AMT_CREDIT_SUM, avg(credit) AS AMT_CREDIT_MEAN,
       median(credit) AS AMT_CREDIT_MEDIAN, CAST(count(*) AS BIGINT) AS SK_ID_PREV_SIZE,
       CAST(count(DISTINCT NAME_CONTRACT_STATUS) AS BIGINT) AS NAME_CONTRACT_STATUS_NUNIQUE,
       coalesce(bool_or(NFLAG_INSURED_ON_APPROVAL <> 0), false) AS NFLAG_INSURED_ON_APPROVAL_ANY
FROM prev
WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR
