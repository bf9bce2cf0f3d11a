-- Every observed value (NULL included) of every text column of the eight tables, with its row count.
SELECT 'application_train' AS table_name, 'NAME_CONTRACT_TYPE' AS column_name, NAME_CONTRACT_TYPE AS level, CAST(count(*) AS BIGINT) AS rows FROM application_train GROUP BY NAME_CONTRACT_TYPE
UNION ALL
SELECT 'application_train' AS table_name, 'CODE_GENDER' AS column_name, CODE_GENDER AS level, CAST(count(*) AS BIGINT) AS rows FROM application_train GROUP BY CODE_GENDER
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_OWN_CAR' AS column_name, FLAG_OWN_CAR AS level, CAST(count(*) AS BIGINT) AS rows FROM application_train GROUP BY FLAG_OWN_CAR
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_OWN_REALTY' AS column_name, FLAG_OWN_REALTY AS level, CAST(count(*) AS BIGINT) AS rows FROM application_train GROUP BY FLAG_OWN_REALTY
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_TYPE_SUITE' AS column_name, NAME_TYPE_SUITE AS level, CAST(count(*) AS BIGINT) AS rows FROM application_train GROUP BY NAME_TYPE_SUITE
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_INCOME_TYPE' AS column_name, NAME_INCOME_TYPE AS level, CAST(count(*) AS BIGINT) AS rows FROM application_train GROUP BY NAME_INCOME_TYPE
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_EDUCATION_TYPE' AS column_name, NAME_EDUCATION_TYPE AS level, CAST(count(*) AS BIGINT) AS rows FROM application_train GROUP BY NAME_EDUCATION_TYPE
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_FAMILY_STATUS' AS column_name, NAME_FAMILY_STATUS AS level, CAST(count(*) AS BIGINT) AS rows FROM application_train GROUP BY NAME_FAMILY_STATUS
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_HOUSING_TYPE' AS column_name, NAME_HOUSING_TYPE AS level, CAST(count(*) AS BIGINT) AS rows FROM application_train GROUP BY NAME_HOUSING_TYPE
UNION ALL
SELECT 'application_train' AS table_name, 'OCCUPATION_TYPE' AS column_name, OCCUPATION_TYPE AS level, CAST(count(*) AS BIGINT) AS rows FROM application_train GROUP BY OCCUPATION_TYPE
UNION ALL
SELECT 'application_train' AS table_name, 'WEEKDAY_APPR_PROCESS_START' AS column_name, WEEKDAY_APPR_PROCESS_START AS level, CAST(count(*) AS BIGINT) AS rows FROM application_train GROUP BY WEEKDAY_APPR_PROCESS_START
UNION ALL
SELECT 'application_train' AS table_name, 'ORGANIZATION_TYPE' AS column_name, ORGANIZATION_TYPE AS level, CAST(count(*) AS BIGINT) AS rows FROM application_train GROUP BY ORGANIZATION_TYPE
UNION ALL
SELECT 'application_train' AS table_name, 'FONDKAPREMONT_MODE' AS column_name, FONDKAPREMONT_MODE AS level, CAST(count(*) AS BIGINT) AS rows FROM application_train GROUP BY FONDKAPREMONT_MODE
UNION ALL
SELECT 'application_train' AS table_name, 'HOUSETYPE_MODE' AS column_name, HOUSETYPE_MODE AS level, CAST(count(*) AS BIGINT) AS rows FROM application_train GROUP BY HOUSETYPE_MODE
UNION ALL
SELECT 'application_train' AS table_name, 'WALLSMATERIAL_MODE' AS column_name, WALLSMATERIAL_MODE AS level, CAST(count(*) AS BIGINT) AS rows FROM application_train GROUP BY WALLSMATERIAL_MODE
UNION ALL
SELECT 'application_train' AS table_name, 'EMERGENCYSTATE_MODE' AS column_name, EMERGENCYSTATE_MODE AS level, CAST(count(*) AS BIGINT) AS rows FROM application_train GROUP BY EMERGENCYSTATE_MODE
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_CONTRACT_TYPE' AS column_name, NAME_CONTRACT_TYPE AS level, CAST(count(*) AS BIGINT) AS rows FROM application_test GROUP BY NAME_CONTRACT_TYPE
UNION ALL
SELECT 'application_test' AS table_name, 'CODE_GENDER' AS column_name, CODE_GENDER AS level, CAST(count(*) AS BIGINT) AS rows FROM application_test GROUP BY CODE_GENDER
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_OWN_CAR' AS column_name, FLAG_OWN_CAR AS level, CAST(count(*) AS BIGINT) AS rows FROM application_test GROUP BY FLAG_OWN_CAR
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_OWN_REALTY' AS column_name, FLAG_OWN_REALTY AS level, CAST(count(*) AS BIGINT) AS rows FROM application_test GROUP BY FLAG_OWN_REALTY
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_TYPE_SUITE' AS column_name, NAME_TYPE_SUITE AS level, CAST(count(*) AS BIGINT) AS rows FROM application_test GROUP BY NAME_TYPE_SUITE
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_INCOME_TYPE' AS column_name, NAME_INCOME_TYPE AS level, CAST(count(*) AS BIGINT) AS rows FROM application_test GROUP BY NAME_INCOME_TYPE
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_EDUCATION_TYPE' AS column_name, NAME_EDUCATION_TYPE AS level, CAST(count(*) AS BIGINT) AS rows FROM application_test GROUP BY NAME_EDUCATION_TYPE
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_FAMILY_STATUS' AS column_name, NAME_FAMILY_STATUS AS level, CAST(count(*) AS BIGINT) AS rows FROM application_test GROUP BY NAME_FAMILY_STATUS
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_HOUSING_TYPE' AS column_name, NAME_HOUSING_TYPE AS level, CAST(count(*) AS BIGINT) AS rows FROM application_test GROUP BY NAME_HOUSING_TYPE
UNION ALL
SELECT 'application_test' AS table_name, 'OCCUPATION_TYPE' AS column_name, OCCUPATION_TYPE AS level, CAST(count(*) AS BIGINT) AS rows FROM application_test GROUP BY OCCUPATION_TYPE
UNION ALL
SELECT 'application_test' AS table_name, 'WEEKDAY_APPR_PROCESS_START' AS column_name, WEEKDAY_APPR_PROCESS_START AS level, CAST(count(*) AS BIGINT) AS rows FROM application_test GROUP BY WEEKDAY_APPR_PROCESS_START
UNION ALL
SELECT 'application_test' AS table_name, 'ORGANIZATION_TYPE' AS column_name, ORGANIZATION_TYPE AS level, CAST(count(*) AS BIGINT) AS rows FROM application_test GROUP BY ORGANIZATION_TYPE
UNION ALL
SELECT 'application_test' AS table_name, 'FONDKAPREMONT_MODE' AS column_name, FONDKAPREMONT_MODE AS level, CAST(count(*) AS BIGINT) AS rows FROM application_test GROUP BY FONDKAPREMONT_MODE
UNION ALL
SELECT 'application_test' AS table_name, 'HOUSETYPE_MODE' AS column_name, HOUSETYPE_MODE AS level, CAST(count(*) AS BIGINT) AS rows FROM application_test GROUP BY HOUSETYPE_MODE
UNION ALL
SELECT 'application_test' AS table_name, 'WALLSMATERIAL_MODE' AS column_name, WALLSMATERIAL_MODE AS level, CAST(count(*) AS BIGINT) AS rows FROM application_test GROUP BY WALLSMATERIAL_MODE
UNION ALL
SELECT 'application_test' AS table_name, 'EMERGENCYSTATE_MODE' AS column_name, EMERGENCYSTATE_MODE AS level, CAST(count(*) AS BIGINT) AS rows FROM application_test GROUP BY EMERGENCYSTATE_MODE
UNION ALL
SELECT 'bureau' AS table_name, 'CREDIT_ACTIVE' AS column_name, CREDIT_ACTIVE AS level, CAST(count(*) AS BIGINT) AS rows FROM bureau GROUP BY CREDIT_ACTIVE
UNION ALL
SELECT 'bureau' AS table_name, 'CREDIT_CURRENCY' AS column_name, CREDIT_CURRENCY AS level, CAST(count(*) AS BIGINT) AS rows FROM bureau GROUP BY CREDIT_CURRENCY
UNION ALL
SELECT 'bureau' AS table_name, 'CREDIT_TYPE' AS column_name, CREDIT_TYPE AS level, CAST(count(*) AS BIGINT) AS rows FROM bureau GROUP BY CREDIT_TYPE
UNION ALL
SELECT 'bureau_balance' AS table_name, 'STATUS' AS column_name, STATUS AS level, CAST(count(*) AS BIGINT) AS rows FROM bureau_balance GROUP BY STATUS
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_CONTRACT_TYPE' AS column_name, NAME_CONTRACT_TYPE AS level, CAST(count(*) AS BIGINT) AS rows FROM previous_application GROUP BY NAME_CONTRACT_TYPE
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_CASH_LOAN_PURPOSE' AS column_name, NAME_CASH_LOAN_PURPOSE AS level, CAST(count(*) AS BIGINT) AS rows FROM previous_application GROUP BY NAME_CASH_LOAN_PURPOSE
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_CONTRACT_STATUS' AS column_name, NAME_CONTRACT_STATUS AS level, CAST(count(*) AS BIGINT) AS rows FROM previous_application GROUP BY NAME_CONTRACT_STATUS
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_PAYMENT_TYPE' AS column_name, NAME_PAYMENT_TYPE AS level, CAST(count(*) AS BIGINT) AS rows FROM previous_application GROUP BY NAME_PAYMENT_TYPE
UNION ALL
SELECT 'previous_application' AS table_name, 'CODE_REJECT_REASON' AS column_name, CODE_REJECT_REASON AS level, CAST(count(*) AS BIGINT) AS rows FROM previous_application GROUP BY CODE_REJECT_REASON
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_CLIENT_TYPE' AS column_name, NAME_CLIENT_TYPE AS level, CAST(count(*) AS BIGINT) AS rows FROM previous_application GROUP BY NAME_CLIENT_TYPE
UNION ALL
SELECT 'previous_application' AS table_name, 'CHANNEL_TYPE' AS column_name, CHANNEL_TYPE AS level, CAST(count(*) AS BIGINT) AS rows FROM previous_application GROUP BY CHANNEL_TYPE
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_YIELD_GROUP' AS column_name, NAME_YIELD_GROUP AS level, CAST(count(*) AS BIGINT) AS rows FROM previous_application GROUP BY NAME_YIELD_GROUP
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'NAME_CONTRACT_STATUS' AS column_name, NAME_CONTRACT_STATUS AS level, CAST(count(*) AS BIGINT) AS rows FROM pos_cash_balance GROUP BY NAME_CONTRACT_STATUS
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'NAME_CONTRACT_STATUS' AS column_name, NAME_CONTRACT_STATUS AS level, CAST(count(*) AS BIGINT) AS rows FROM credit_card_balance GROUP BY NAME_CONTRACT_STATUS
