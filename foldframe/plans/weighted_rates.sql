-- Each earlier application's rates times its credit amount; missing in, missing out.
SELECT SK_ID_PREV,
       (CASE WHEN isnan(RATE_DOWN_PAYMENT) THEN NULL ELSE RATE_DOWN_PAYMENT END) * (CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END) AS WEIGHTED_RATE_DOWN,
       (CASE WHEN isnan(RATE_INTEREST_PRIMARY) THEN NULL ELSE RATE_INTEREST_PRIMARY END) * (CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END) AS WEIGHTED_RATE_INTEREST_PRIMARY,
       (CASE WHEN isnan(RATE_INTEREST_PRIVILEGED) THEN NULL ELSE RATE_INTEREST_PRIVILEGED END) * (CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END) AS WEIGHTED_RATE_INTEREST_PRIVILEGED
FROM previous_application
