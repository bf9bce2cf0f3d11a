-- The earlier-applications table, whole, with NaN in double columns turned into NULL.
SELECT SK_ID_PREV,
       SK_ID_CURR,
       NAME_CONTRACT_TYPE,
       (CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) AS AMT_ANNUITY,
       (CASE WHEN isnan(AMT_APPLICATION) THEN NULL ELSE AMT_APPLICATION END) AS AMT_APPLICATION,
       (CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END) AS AMT_CREDIT,
       (CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END) AS AMT_GOODS_PRICE,
       (CASE WHEN isnan(RATE_DOWN_PAYMENT) THEN NULL ELSE RATE_DOWN_PAYMENT END) AS RATE_DOWN_PAYMENT,
       (CASE WHEN isnan(RATE_INTEREST_PRIMARY) THEN NULL ELSE RATE_INTEREST_PRIMARY END) AS RATE_INTEREST_PRIMARY,
       (CASE WHEN isnan(RATE_INTEREST_PRIVILEGED) THEN NULL ELSE RATE_INTEREST_PRIVILEGED END) AS RATE_INTEREST_PRIVILEGED,
       NAME_CASH_LOAN_PURPOSE,
       NAME_CONTRACT_STATUS,
       DAYS_DECISION,
       NAME_PAYMENT_TYPE,
       CODE_REJECT_REASON,
       NAME_CLIENT_TYPE,
       CHANNEL_TYPE,
       SELLERPLACE_AREA,
       (CASE WHEN isnan(CNT_PAYMENT) THEN NULL ELSE CNT_PAYMENT END) AS CNT_PAYMENT,
       NAME_YIELD_GROUP,
       DAYS_FIRST_DRAWING,
       DAYS_FIRST_DUE,
       DAYS_LAST_DUE_1ST_VERSION,
       DAYS_LAST_DUE,
       DAYS_TERMINATION,
       NFLAG_INSURED_ON_APPROVAL
FROM previous_application
