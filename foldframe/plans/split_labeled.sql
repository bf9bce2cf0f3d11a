-- Every stacked applicant, marked labelled (training) or unlabelled (scoring).
SELECT SK_ID_CURR, TARGET IS NOT NULL AS labeled FROM application_train
UNION ALL
SELECT SK_ID_CURR, false AS labeled FROM application_test
