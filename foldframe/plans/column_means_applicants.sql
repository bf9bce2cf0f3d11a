-- Mean (NaN counted as missing) and missing count of every numeric stacked applicant column.
WITH stacked AS (
  SELECT SK_ID_CURR, CNT_CHILDREN, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, AMT_GOODS_PRICE, REGION_POPULATION_RELATIVE, DAYS_BIRTH, DAYS_EMPLOYED, DAYS_REGISTRATION, DAYS_ID_PUBLISH, OWN_CAR_AGE, FLAG_MOBIL, FLAG_EMP_PHONE, FLAG_WORK_PHONE, FLAG_CONT_MOBILE, FLAG_PHONE, FLAG_EMAIL, CNT_FAM_MEMBERS, REGION_RATING_CLIENT, REGION_RATING_CLIENT_W_CITY, HOUR_APPR_PROCESS_START, REG_REGION_NOT_LIVE_REGION, REG_REGION_NOT_WORK_REGION, LIVE_REGION_NOT_WORK_REGION, REG_CITY_NOT_LIVE_CITY, REG_CITY_NOT_WORK_CITY, LIVE_CITY_NOT_WORK_CITY, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3, APARTMENTS_AVG, BASEMENTAREA_AVG, YEARS_BEGINEXPLUATATION_AVG, YEARS_BUILD_AVG, COMMONAREA_AVG, ELEVATORS_AVG, ENTRANCES_AVG, FLOORSMAX_AVG, FLOORSMIN_AVG, LANDAREA_AVG, LIVINGAPARTMENTS_AVG, LIVINGAREA_AVG, NONLIVINGAPARTMENTS_AVG, NONLIVINGAREA_AVG, APARTMENTS_MODE, BASEMENTAREA_MODE, YEARS_BEGINEXPLUATATION_MODE, YEARS_BUILD_MODE, COMMONAREA_MODE, ELEVATORS_MODE, ENTRANCES_MODE, FLOORSMAX_MODE, FLOORSMIN_MODE, LANDAREA_MODE, LIVINGAPARTMENTS_MODE, LIVINGAREA_MODE, NONLIVINGAPARTMENTS_MODE, NONLIVINGAREA_MODE, APARTMENTS_MEDI, BASEMENTAREA_MEDI, YEARS_BEGINEXPLUATATION_MEDI, YEARS_BUILD_MEDI, COMMONAREA_MEDI, ELEVATORS_MEDI, ENTRANCES_MEDI, FLOORSMAX_MEDI, FLOORSMIN_MEDI, LANDAREA_MEDI, LIVINGAPARTMENTS_MEDI, LIVINGAREA_MEDI, NONLIVINGAPARTMENTS_MEDI, NONLIVINGAREA_MEDI, TOTALAREA_MODE, OBS_30_CNT_SOCIAL_CIRCLE, DEF_30_CNT_SOCIAL_CIRCLE, OBS_60_CNT_SOCIAL_CIRCLE, DEF_60_CNT_SOCIAL_CIRCLE, DAYS_LAST_PHONE_CHANGE, FLAG_DOCUMENT_2, FLAG_DOCUMENT_3, FLAG_DOCUMENT_4, FLAG_DOCUMENT_5, FLAG_DOCUMENT_6, FLAG_DOCUMENT_7, FLAG_DOCUMENT_8, FLAG_DOCUMENT_9, FLAG_DOCUMENT_10, FLAG_DOCUMENT_11, FLAG_DOCUMENT_12, FLAG_DOCUMENT_13, FLAG_DOCUMENT_14, FLAG_DOCUMENT_15, FLAG_DOCUMENT_16, FLAG_DOCUMENT_17, FLAG_DOCUMENT_18, FLAG_DOCUMENT_19, FLAG_DOCUMENT_20, FLAG_DOCUMENT_21, AMT_REQ_CREDIT_BUREAU_HOUR, AMT_REQ_CREDIT_BUREAU_DAY, AMT_REQ_CREDIT_BUREAU_WEEK, AMT_REQ_CREDIT_BUREAU_MON, AMT_REQ_CREDIT_BUREAU_QRT, AMT_REQ_CREDIT_BUREAU_YEAR FROM application_train
  UNION ALL
  SELECT SK_ID_CURR, CNT_CHILDREN, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, AMT_GOODS_PRICE, REGION_POPULATION_RELATIVE, DAYS_BIRTH, DAYS_EMPLOYED, DAYS_REGISTRATION, DAYS_ID_PUBLISH, OWN_CAR_AGE, FLAG_MOBIL, FLAG_EMP_PHONE, FLAG_WORK_PHONE, FLAG_CONT_MOBILE, FLAG_PHONE, FLAG_EMAIL, CNT_FAM_MEMBERS, REGION_RATING_CLIENT, REGION_RATING_CLIENT_W_CITY, HOUR_APPR_PROCESS_START, REG_REGION_NOT_LIVE_REGION, REG_REGION_NOT_WORK_REGION, LIVE_REGION_NOT_WORK_REGION, REG_CITY_NOT_LIVE_CITY, REG_CITY_NOT_WORK_CITY, LIVE_CITY_NOT_WORK_CITY, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3, APARTMENTS_AVG, BASEMENTAREA_AVG, YEARS_BEGINEXPLUATATION_AVG, YEARS_BUILD_AVG, COMMONAREA_AVG, ELEVATORS_AVG, ENTRANCES_AVG, FLOORSMAX_AVG, FLOORSMIN_AVG, LANDAREA_AVG, LIVINGAPARTMENTS_AVG, LIVINGAREA_AVG, NONLIVINGAPARTMENTS_AVG, NONLIVINGAREA_AVG, APARTMENTS_MODE, BASEMENTAREA_MODE, YEARS_BEGINEXPLUATATION_MODE, YEARS_BUILD_MODE, COMMONAREA_MODE, ELEVATORS_MODE, ENTRANCES_MODE, FLOORSMAX_MODE, FLOORSMIN_MODE, LANDAREA_MODE, LIVINGAPARTMENTS_MODE, LIVINGAREA_MODE, NONLIVINGAPARTMENTS_MODE, NONLIVINGAREA_MODE, APARTMENTS_MEDI, BASEMENTAREA_MEDI, YEARS_BEGINEXPLUATATION_MEDI, YEARS_BUILD_MEDI, COMMONAREA_MEDI, ELEVATORS_MEDI, ENTRANCES_MEDI, FLOORSMAX_MEDI, FLOORSMIN_MEDI, LANDAREA_MEDI, LIVINGAPARTMENTS_MEDI, LIVINGAREA_MEDI, NONLIVINGAPARTMENTS_MEDI, NONLIVINGAREA_MEDI, TOTALAREA_MODE, OBS_30_CNT_SOCIAL_CIRCLE, DEF_30_CNT_SOCIAL_CIRCLE, OBS_60_CNT_SOCIAL_CIRCLE, DEF_60_CNT_SOCIAL_CIRCLE, DAYS_LAST_PHONE_CHANGE, FLAG_DOCUMENT_2, FLAG_DOCUMENT_3, FLAG_DOCUMENT_4, FLAG_DOCUMENT_5, FLAG_DOCUMENT_6, FLAG_DOCUMENT_7, FLAG_DOCUMENT_8, FLAG_DOCUMENT_9, FLAG_DOCUMENT_10, FLAG_DOCUMENT_11, FLAG_DOCUMENT_12, FLAG_DOCUMENT_13, FLAG_DOCUMENT_14, FLAG_DOCUMENT_15, FLAG_DOCUMENT_16, FLAG_DOCUMENT_17, FLAG_DOCUMENT_18, FLAG_DOCUMENT_19, FLAG_DOCUMENT_20, FLAG_DOCUMENT_21, AMT_REQ_CREDIT_BUREAU_HOUR, AMT_REQ_CREDIT_BUREAU_DAY, AMT_REQ_CREDIT_BUREAU_WEEK, AMT_REQ_CREDIT_BUREAU_MON, AMT_REQ_CREDIT_BUREAU_QRT, AMT_REQ_CREDIT_BUREAU_YEAR FROM application_test
)
SELECT 'SK_ID_CURR' AS column_name, avg(SK_ID_CURR) AS mean, CAST(count_if(SK_ID_CURR IS NULL) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'CNT_CHILDREN' AS column_name, avg(CNT_CHILDREN) AS mean, CAST(count_if(CNT_CHILDREN IS NULL) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'AMT_INCOME_TOTAL' AS column_name, avg((CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END)) AS mean, CAST(count_if(AMT_INCOME_TOTAL IS NULL OR isnan(AMT_INCOME_TOTAL)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'AMT_CREDIT' AS column_name, avg((CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END)) AS mean, CAST(count_if(AMT_CREDIT IS NULL OR isnan(AMT_CREDIT)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'AMT_ANNUITY' AS column_name, avg((CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END)) AS mean, CAST(count_if(AMT_ANNUITY IS NULL OR isnan(AMT_ANNUITY)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'AMT_GOODS_PRICE' AS column_name, avg((CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END)) AS mean, CAST(count_if(AMT_GOODS_PRICE IS NULL OR isnan(AMT_GOODS_PRICE)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'REGION_POPULATION_RELATIVE' AS column_name, avg((CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END)) AS mean, CAST(count_if(REGION_POPULATION_RELATIVE IS NULL OR isnan(REGION_POPULATION_RELATIVE)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'DAYS_BIRTH' AS column_name, avg((CASE WHEN isnan(DAYS_BIRTH) THEN NULL ELSE DAYS_BIRTH END)) AS mean, CAST(count_if(DAYS_BIRTH IS NULL OR isnan(DAYS_BIRTH)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'DAYS_EMPLOYED' AS column_name, avg((CASE WHEN isnan(DAYS_EMPLOYED) THEN NULL ELSE DAYS_EMPLOYED END)) AS mean, CAST(count_if(DAYS_EMPLOYED IS NULL OR isnan(DAYS_EMPLOYED)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'DAYS_REGISTRATION' AS column_name, avg((CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END)) AS mean, CAST(count_if(DAYS_REGISTRATION IS NULL OR isnan(DAYS_REGISTRATION)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'DAYS_ID_PUBLISH' AS column_name, avg((CASE WHEN isnan(DAYS_ID_PUBLISH) THEN NULL ELSE DAYS_ID_PUBLISH END)) AS mean, CAST(count_if(DAYS_ID_PUBLISH IS NULL OR isnan(DAYS_ID_PUBLISH)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'OWN_CAR_AGE' AS column_name, avg((CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END)) AS mean, CAST(count_if(OWN_CAR_AGE IS NULL OR isnan(OWN_CAR_AGE)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'FLAG_MOBIL' AS column_name, avg(FLAG_MOBIL) AS mean, CAST(count_if(FLAG_MOBIL IS NULL) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'FLAG_EMP_PHONE' AS column_name, avg(FLAG_EMP_PHONE) AS mean, CAST(count_if(FLAG_EMP_PHONE IS NULL) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'FLAG_WORK_PHONE' AS column_name, avg(FLAG_WORK_PHONE) AS mean, CAST(count_if(FLAG_WORK_PHONE IS NULL) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'FLAG_CONT_MOBILE' AS column_name, avg(FLAG_CONT_MOBILE) AS mean, CAST(count_if(FLAG_CONT_MOBILE IS NULL) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'FLAG_PHONE' AS column_name, avg(FLAG_PHONE) AS mean, CAST(count_if(FLAG_PHONE IS NULL) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'FLAG_EMAIL' AS column_name, avg(FLAG_EMAIL) AS mean, CAST(count_if(FLAG_EMAIL IS NULL) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'CNT_FAM_MEMBERS' AS column_name, avg(CNT_FAM_MEMBERS) AS mean, CAST(count_if(CNT_FAM_MEMBERS IS NULL) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'REGION_RATING_CLIENT' AS column_name, avg(REGION_RATING_CLIENT) AS mean, CAST(count_if(REGION_RATING_CLIENT IS NULL) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'REGION_RATING_CLIENT_W_CITY' AS column_name, avg(REGION_RATING_CLIENT_W_CITY) AS mean, CAST(count_if(REGION_RATING_CLIENT_W_CITY IS NULL) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'HOUR_APPR_PROCESS_START' AS column_name, avg(HOUR_APPR_PROCESS_START) AS mean, CAST(count_if(HOUR_APPR_PROCESS_START IS NULL) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'REG_REGION_NOT_LIVE_REGION' AS column_name, avg(REG_REGION_NOT_LIVE_REGION) AS mean, CAST(count_if(REG_REGION_NOT_LIVE_REGION IS NULL) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'REG_REGION_NOT_WORK_REGION' AS column_name, avg(REG_REGION_NOT_WORK_REGION) AS mean, CAST(count_if(REG_REGION_NOT_WORK_REGION IS NULL) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'LIVE_REGION_NOT_WORK_REGION' AS column_name, avg(LIVE_REGION_NOT_WORK_REGION) AS mean, CAST(count_if(LIVE_REGION_NOT_WORK_REGION IS NULL) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'REG_CITY_NOT_LIVE_CITY' AS column_name, avg(REG_CITY_NOT_LIVE_CITY) AS mean, CAST(count_if(REG_CITY_NOT_LIVE_CITY IS NULL) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'REG_CITY_NOT_WORK_CITY' AS column_name, avg(REG_CITY_NOT_WORK_CITY) AS mean, CAST(count_if(REG_CITY_NOT_WORK_CITY IS NULL) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'LIVE_CITY_NOT_WORK_CITY' AS column_name, avg(LIVE_CITY_NOT_WORK_CITY) AS mean, CAST(count_if(LIVE_CITY_NOT_WORK_CITY IS NULL) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'EXT_SOURCE_1' AS column_name, avg((CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END)) AS mean, CAST(count_if(EXT_SOURCE_1 IS NULL OR isnan(EXT_SOURCE_1)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'EXT_SOURCE_2' AS column_name, avg((CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END)) AS mean, CAST(count_if(EXT_SOURCE_2 IS NULL OR isnan(EXT_SOURCE_2)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'EXT_SOURCE_3' AS column_name, avg((CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END)) AS mean, CAST(count_if(EXT_SOURCE_3 IS NULL OR isnan(EXT_SOURCE_3)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'APARTMENTS_AVG' AS column_name, avg((CASE WHEN isnan(APARTMENTS_AVG) THEN NULL ELSE APARTMENTS_AVG END)) AS mean, CAST(count_if(APARTMENTS_AVG IS NULL OR isnan(APARTMENTS_AVG)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'BASEMENTAREA_AVG' AS column_name, avg((CASE WHEN isnan(BASEMENTAREA_AVG) THEN NULL ELSE BASEMENTAREA_AVG END)) AS mean, CAST(count_if(BASEMENTAREA_AVG IS NULL OR isnan(BASEMENTAREA_AVG)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'YEARS_BEGINEXPLUATATION_AVG' AS column_name, avg((CASE WHEN isnan(YEARS_BEGINEXPLUATATION_AVG) THEN NULL ELSE YEARS_BEGINEXPLUATATION_AVG END)) AS mean, CAST(count_if(YEARS_BEGINEXPLUATATION_AVG IS NULL OR isnan(YEARS_BEGINEXPLUATATION_AVG)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'YEARS_BUILD_AVG' AS column_name, avg((CASE WHEN isnan(YEARS_BUILD_AVG) THEN NULL ELSE YEARS_BUILD_AVG END)) AS mean, CAST(count_if(YEARS_BUILD_AVG IS NULL OR isnan(YEARS_BUILD_AVG)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'COMMONAREA_AVG' AS column_name, avg((CASE WHEN isnan(COMMONAREA_AVG) THEN NULL ELSE COMMONAREA_AVG END)) AS mean, CAST(count_if(COMMONAREA_AVG IS NULL OR isnan(COMMONAREA_AVG)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'ELEVATORS_AVG' AS column_name, avg((CASE WHEN isnan(ELEVATORS_AVG) THEN NULL ELSE ELEVATORS_AVG END)) AS mean, CAST(count_if(ELEVATORS_AVG IS NULL OR isnan(ELEVATORS_AVG)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'ENTRANCES_AVG' AS column_name, avg((CASE WHEN isnan(ENTRANCES_AVG) THEN NULL ELSE ENTRANCES_AVG END)) AS mean, CAST(count_if(ENTRANCES_AVG IS NULL OR isnan(ENTRANCES_AVG)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'FLOORSMAX_AVG' AS column_name, avg((CASE WHEN isnan(FLOORSMAX_AVG) THEN NULL ELSE FLOORSMAX_AVG END)) AS mean, CAST(count_if(FLOORSMAX_AVG IS NULL OR isnan(FLOORSMAX_AVG)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'FLOORSMIN_AVG' AS column_name, avg((CASE WHEN isnan(FLOORSMIN_AVG) THEN NULL ELSE FLOORSMIN_AVG END)) AS mean, CAST(count_if(FLOORSMIN_AVG IS NULL OR isnan(FLOORSMIN_AVG)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'LANDAREA_AVG' AS column_name, avg((CASE WHEN isnan(LANDAREA_AVG) THEN NULL ELSE LANDAREA_AVG END)) AS mean, CAST(count_if(LANDAREA_AVG IS NULL OR isnan(LANDAREA_AVG)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'LIVINGAPARTMENTS_AVG' AS column_name, avg((CASE WHEN isnan(LIVINGAPARTMENTS_AVG) THEN NULL ELSE LIVINGAPARTMENTS_AVG END)) AS mean, CAST(count_if(LIVINGAPARTMENTS_AVG IS NULL OR isnan(LIVINGAPARTMENTS_AVG)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'LIVINGAREA_AVG' AS column_name, avg((CASE WHEN isnan(LIVINGAREA_AVG) THEN NULL ELSE LIVINGAREA_AVG END)) AS mean, CAST(count_if(LIVINGAREA_AVG IS NULL OR isnan(LIVINGAREA_AVG)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'NONLIVINGAPARTMENTS_AVG' AS column_name, avg((CASE WHEN isnan(NONLIVINGAPARTMENTS_AVG) THEN NULL ELSE NONLIVINGAPARTMENTS_AVG END)) AS mean, CAST(count_if(NONLIVINGAPARTMENTS_AVG IS NULL OR isnan(NONLIVINGAPARTMENTS_AVG)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'NONLIVINGAREA_AVG' AS column_name, avg((CASE WHEN isnan(NONLIVINGAREA_AVG) THEN NULL ELSE NONLIVINGAREA_AVG END)) AS mean, CAST(count_if(NONLIVINGAREA_AVG IS NULL OR isnan(NONLIVINGAREA_AVG)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'APARTMENTS_MODE' AS column_name, avg((CASE WHEN isnan(APARTMENTS_MODE) THEN NULL ELSE APARTMENTS_MODE END)) AS mean, CAST(count_if(APARTMENTS_MODE IS NULL OR isnan(APARTMENTS_MODE)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'BASEMENTAREA_MODE' AS column_name, avg((CASE WHEN isnan(BASEMENTAREA_MODE) THEN NULL ELSE BASEMENTAREA_MODE END)) AS mean, CAST(count_if(BASEMENTAREA_MODE IS NULL OR isnan(BASEMENTAREA_MODE)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'YEARS_BEGINEXPLUATATION_MODE' AS column_name, avg((CASE WHEN isnan(YEARS_BEGINEXPLUATATION_MODE) THEN NULL ELSE YEARS_BEGINEXPLUATATION_MODE END)) AS mean, CAST(count_if(YEARS_BEGINEXPLUATATION_MODE IS NULL OR isnan(YEARS_BEGINEXPLUATATION_MODE)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'YEARS_BUILD_MODE' AS column_name, avg((CASE WHEN isnan(YEARS_BUILD_MODE) THEN NULL ELSE YEARS_BUILD_MODE END)) AS mean, CAST(count_if(YEARS_BUILD_MODE IS NULL OR isnan(YEARS_BUILD_MODE)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'COMMONAREA_MODE' AS column_name, avg((CASE WHEN isnan(COMMONAREA_MODE) THEN NULL ELSE COMMONAREA_MODE END)) AS mean, CAST(count_if(COMMONAREA_MODE IS NULL OR isnan(COMMONAREA_MODE)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'ELEVATORS_MODE' AS column_name, avg((CASE WHEN isnan(ELEVATORS_MODE) THEN NULL ELSE ELEVATORS_MODE END)) AS mean, CAST(count_if(ELEVATORS_MODE IS NULL OR isnan(ELEVATORS_MODE)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'ENTRANCES_MODE' AS column_name, avg((CASE WHEN isnan(ENTRANCES_MODE) THEN NULL ELSE ENTRANCES_MODE END)) AS mean, CAST(count_if(ENTRANCES_MODE IS NULL OR isnan(ENTRANCES_MODE)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'FLOORSMAX_MODE' AS column_name, avg((CASE WHEN isnan(FLOORSMAX_MODE) THEN NULL ELSE FLOORSMAX_MODE END)) AS mean, CAST(count_if(FLOORSMAX_MODE IS NULL OR isnan(FLOORSMAX_MODE)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'FLOORSMIN_MODE' AS column_name, avg((CASE WHEN isnan(FLOORSMIN_MODE) THEN NULL ELSE FLOORSMIN_MODE END)) AS mean, CAST(count_if(FLOORSMIN_MODE IS NULL OR isnan(FLOORSMIN_MODE)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'LANDAREA_MODE' AS column_name, avg((CASE WHEN isnan(LANDAREA_MODE) THEN NULL ELSE LANDAREA_MODE END)) AS mean, CAST(count_if(LANDAREA_MODE IS NULL OR isnan(LANDAREA_MODE)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'LIVINGAPARTMENTS_MODE' AS column_name, avg((CASE WHEN isnan(LIVINGAPARTMENTS_MODE) THEN NULL ELSE LIVINGAPARTMENTS_MODE END)) AS mean, CAST(count_if(LIVINGAPARTMENTS_MODE IS NULL OR isnan(LIVINGAPARTMENTS_MODE)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'LIVINGAREA_MODE' AS column_name, avg((CASE WHEN isnan(LIVINGAREA_MODE) THEN NULL ELSE LIVINGAREA_MODE END)) AS mean, CAST(count_if(LIVINGAREA_MODE IS NULL OR isnan(LIVINGAREA_MODE)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'NONLIVINGAPARTMENTS_MODE' AS column_name, avg((CASE WHEN isnan(NONLIVINGAPARTMENTS_MODE) THEN NULL ELSE NONLIVINGAPARTMENTS_MODE END)) AS mean, CAST(count_if(NONLIVINGAPARTMENTS_MODE IS NULL OR isnan(NONLIVINGAPARTMENTS_MODE)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'NONLIVINGAREA_MODE' AS column_name, avg((CASE WHEN isnan(NONLIVINGAREA_MODE) THEN NULL ELSE NONLIVINGAREA_MODE END)) AS mean, CAST(count_if(NONLIVINGAREA_MODE IS NULL OR isnan(NONLIVINGAREA_MODE)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'APARTMENTS_MEDI' AS column_name, avg((CASE WHEN isnan(APARTMENTS_MEDI) THEN NULL ELSE APARTMENTS_MEDI END)) AS mean, CAST(count_if(APARTMENTS_MEDI IS NULL OR isnan(APARTMENTS_MEDI)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'BASEMENTAREA_MEDI' AS column_name, avg((CASE WHEN isnan(BASEMENTAREA_MEDI) THEN NULL ELSE BASEMENTAREA_MEDI END)) AS mean, CAST(count_if(BASEMENTAREA_MEDI IS NULL OR isnan(BASEMENTAREA_MEDI)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'YEARS_BEGINEXPLUATATION_MEDI' AS column_name, avg((CASE WHEN isnan(YEARS_BEGINEXPLUATATION_MEDI) THEN NULL ELSE YEARS_BEGINEXPLUATATION_MEDI END)) AS mean, CAST(count_if(YEARS_BEGINEXPLUATATION_MEDI IS NULL OR isnan(YEARS_BEGINEXPLUATATION_MEDI)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'YEARS_BUILD_MEDI' AS column_name, avg((CASE WHEN isnan(YEARS_BUILD_MEDI) THEN NULL ELSE YEARS_BUILD_MEDI END)) AS mean, CAST(count_if(YEARS_BUILD_MEDI IS NULL OR isnan(YEARS_BUILD_MEDI)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'COMMONAREA_MEDI' AS column_name, avg((CASE WHEN isnan(COMMONAREA_MEDI) THEN NULL ELSE COMMONAREA_MEDI END)) AS mean, CAST(count_if(COMMONAREA_MEDI IS NULL OR isnan(COMMONAREA_MEDI)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'ELEVATORS_MEDI' AS column_name, avg((CASE WHEN isnan(ELEVATORS_MEDI) THEN NULL ELSE ELEVATORS_MEDI END)) AS mean, CAST(count_if(ELEVATORS_MEDI IS NULL OR isnan(ELEVATORS_MEDI)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'ENTRANCES_MEDI' AS column_name, avg((CASE WHEN isnan(ENTRANCES_MEDI) THEN NULL ELSE ENTRANCES_MEDI END)) AS mean, CAST(count_if(ENTRANCES_MEDI IS NULL OR isnan(ENTRANCES_MEDI)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'FLOORSMAX_MEDI' AS column_name, avg((CASE WHEN isnan(FLOORSMAX_MEDI) THEN NULL ELSE FLOORSMAX_MEDI END)) AS mean, CAST(count_if(FLOORSMAX_MEDI IS NULL OR isnan(FLOORSMAX_MEDI)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'FLOORSMIN_MEDI' AS column_name, avg((CASE WHEN isnan(FLOORSMIN_MEDI) THEN NULL ELSE FLOORSMIN_MEDI END)) AS mean, CAST(count_if(FLOORSMIN_MEDI IS NULL OR isnan(FLOORSMIN_MEDI)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'LANDAREA_MEDI' AS column_name, avg((CASE WHEN isnan(LANDAREA_MEDI) THEN NULL ELSE LANDAREA_MEDI END)) AS mean, CAST(count_if(LANDAREA_MEDI IS NULL OR isnan(LANDAREA_MEDI)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'LIVINGAPARTMENTS_MEDI' AS column_name, avg((CASE WHEN isnan(LIVINGAPARTMENTS_MEDI) THEN NULL ELSE LIVINGAPARTMENTS_MEDI END)) AS mean, CAST(count_if(LIVINGAPARTMENTS_MEDI IS NULL OR isnan(LIVINGAPARTMENTS_MEDI)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'LIVINGAREA_MEDI' AS column_name, avg((CASE WHEN isnan(LIVINGAREA_MEDI) THEN NULL ELSE LIVINGAREA_MEDI END)) AS mean, CAST(count_if(LIVINGAREA_MEDI IS NULL OR isnan(LIVINGAREA_MEDI)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'NONLIVINGAPARTMENTS_MEDI' AS column_name, avg((CASE WHEN isnan(NONLIVINGAPARTMENTS_MEDI) THEN NULL ELSE NONLIVINGAPARTMENTS_MEDI END)) AS mean, CAST(count_if(NONLIVINGAPARTMENTS_MEDI IS NULL OR isnan(NONLIVINGAPARTMENTS_MEDI)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'NONLIVINGAREA_MEDI' AS column_name, avg((CASE WHEN isnan(NONLIVINGAREA_MEDI) THEN NULL ELSE NONLIVINGAREA_MEDI END)) AS mean, CAST(count_if(NONLIVINGAREA_MEDI IS NULL OR isnan(NONLIVINGAREA_MEDI)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'TOTALAREA_MODE' AS column_name, avg((CASE WHEN isnan(TOTALAREA_MODE) THEN NULL ELSE TOTALAREA_MODE END)) AS mean, CAST(count_if(TOTALAREA_MODE IS NULL OR isnan(TOTALAREA_MODE)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'OBS_30_CNT_SOCIAL_CIRCLE' AS column_name, avg((CASE WHEN isnan(OBS_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE OBS_30_CNT_SOCIAL_CIRCLE END)) AS mean, CAST(count_if(OBS_30_CNT_SOCIAL_CIRCLE IS NULL OR isnan(OBS_30_CNT_SOCIAL_CIRCLE)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'DEF_30_CNT_SOCIAL_CIRCLE' AS column_name, avg((CASE WHEN isnan(DEF_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE DEF_30_CNT_SOCIAL_CIRCLE END)) AS mean, CAST(count_if(DEF_30_CNT_SOCIAL_CIRCLE IS NULL OR isnan(DEF_30_CNT_SOCIAL_CIRCLE)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'OBS_60_CNT_SOCIAL_CIRCLE' AS column_name, avg((CASE WHEN isnan(OBS_60_CNT_SOCIAL_CIRCLE) THEN NULL ELSE OBS_60_CNT_SOCIAL_CIRCLE END)) AS mean, CAST(count_if(OBS_60_CNT_SOCIAL_CIRCLE IS NULL OR isnan(OBS_60_CNT_SOCIAL_CIRCLE)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'DEF_60_CNT_SOCIAL_CIRCLE' AS column_name, avg((CASE WHEN isnan(DEF_60_CNT_SOCIAL_CIRCLE) THEN NULL ELSE DEF_60_CNT_SOCIAL_CIRCLE END)) AS mean, CAST(count_if(DEF_60_CNT_SOCIAL_CIRCLE IS NULL OR isnan(DEF_60_CNT_SOCIAL_CIRCLE)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'DAYS_LAST_PHONE_CHANGE' AS column_name, avg((CASE WHEN isnan(DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE DAYS_LAST_PHONE_CHANGE END)) AS mean, CAST(count_if(DAYS_LAST_PHONE_CHANGE IS NULL OR isnan(DAYS_LAST_PHONE_CHANGE)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'FLAG_DOCUMENT_2' AS column_name, avg(FLAG_DOCUMENT_2) AS mean, CAST(count_if(FLAG_DOCUMENT_2 IS NULL) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'FLAG_DOCUMENT_3' AS column_name, avg(FLAG_DOCUMENT_3) AS mean, CAST(count_if(FLAG_DOCUMENT_3 IS NULL) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'FLAG_DOCUMENT_4' AS column_name, avg(FLAG_DOCUMENT_4) AS mean, CAST(count_if(FLAG_DOCUMENT_4 IS NULL) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'FLAG_DOCUMENT_5' AS column_name, avg(FLAG_DOCUMENT_5) AS mean, CAST(count_if(FLAG_DOCUMENT_5 IS NULL) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'FLAG_DOCUMENT_6' AS column_name, avg(FLAG_DOCUMENT_6) AS mean, CAST(count_if(FLAG_DOCUMENT_6 IS NULL) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'FLAG_DOCUMENT_7' AS column_name, avg(FLAG_DOCUMENT_7) AS mean, CAST(count_if(FLAG_DOCUMENT_7 IS NULL) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'FLAG_DOCUMENT_8' AS column_name, avg(FLAG_DOCUMENT_8) AS mean, CAST(count_if(FLAG_DOCUMENT_8 IS NULL) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'FLAG_DOCUMENT_9' AS column_name, avg(FLAG_DOCUMENT_9) AS mean, CAST(count_if(FLAG_DOCUMENT_9 IS NULL) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'FLAG_DOCUMENT_10' AS column_name, avg(FLAG_DOCUMENT_10) AS mean, CAST(count_if(FLAG_DOCUMENT_10 IS NULL) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'FLAG_DOCUMENT_11' AS column_name, avg(FLAG_DOCUMENT_11) AS mean, CAST(count_if(FLAG_DOCUMENT_11 IS NULL) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'FLAG_DOCUMENT_12' AS column_name, avg(FLAG_DOCUMENT_12) AS mean, CAST(count_if(FLAG_DOCUMENT_12 IS NULL) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'FLAG_DOCUMENT_13' AS column_name, avg(FLAG_DOCUMENT_13) AS mean, CAST(count_if(FLAG_DOCUMENT_13 IS NULL) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'FLAG_DOCUMENT_14' AS column_name, avg(FLAG_DOCUMENT_14) AS mean, CAST(count_if(FLAG_DOCUMENT_14 IS NULL) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'FLAG_DOCUMENT_15' AS column_name, avg(FLAG_DOCUMENT_15) AS mean, CAST(count_if(FLAG_DOCUMENT_15 IS NULL) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'FLAG_DOCUMENT_16' AS column_name, avg(FLAG_DOCUMENT_16) AS mean, CAST(count_if(FLAG_DOCUMENT_16 IS NULL) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'FLAG_DOCUMENT_17' AS column_name, avg(FLAG_DOCUMENT_17) AS mean, CAST(count_if(FLAG_DOCUMENT_17 IS NULL) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'FLAG_DOCUMENT_18' AS column_name, avg(FLAG_DOCUMENT_18) AS mean, CAST(count_if(FLAG_DOCUMENT_18 IS NULL) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'FLAG_DOCUMENT_19' AS column_name, avg(FLAG_DOCUMENT_19) AS mean, CAST(count_if(FLAG_DOCUMENT_19 IS NULL) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'FLAG_DOCUMENT_20' AS column_name, avg(FLAG_DOCUMENT_20) AS mean, CAST(count_if(FLAG_DOCUMENT_20 IS NULL) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'FLAG_DOCUMENT_21' AS column_name, avg(FLAG_DOCUMENT_21) AS mean, CAST(count_if(FLAG_DOCUMENT_21 IS NULL) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_HOUR' AS column_name, avg((CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_HOUR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_HOUR END)) AS mean, CAST(count_if(AMT_REQ_CREDIT_BUREAU_HOUR IS NULL OR isnan(AMT_REQ_CREDIT_BUREAU_HOUR)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_DAY' AS column_name, avg((CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_DAY) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_DAY END)) AS mean, CAST(count_if(AMT_REQ_CREDIT_BUREAU_DAY IS NULL OR isnan(AMT_REQ_CREDIT_BUREAU_DAY)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_WEEK' AS column_name, avg((CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_WEEK) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_WEEK END)) AS mean, CAST(count_if(AMT_REQ_CREDIT_BUREAU_WEEK IS NULL OR isnan(AMT_REQ_CREDIT_BUREAU_WEEK)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_MON' AS column_name, avg((CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_MON) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_MON END)) AS mean, CAST(count_if(AMT_REQ_CREDIT_BUREAU_MON IS NULL OR isnan(AMT_REQ_CREDIT_BUREAU_MON)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_QRT' AS column_name, avg((CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_QRT) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_QRT END)) AS mean, CAST(count_if(AMT_REQ_CREDIT_BUREAU_QRT IS NULL OR isnan(AMT_REQ_CREDIT_BUREAU_QRT)) AS BIGINT) AS missing FROM stacked
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS column_name, avg((CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END)) AS mean, CAST(count_if(AMT_REQ_CREDIT_BUREAU_YEAR IS NULL OR isnan(AMT_REQ_CREDIT_BUREAU_YEAR)) AS BIGINT) AS missing FROM stacked
