-- Labelled applicants per class.
SELECT TARGET, CAST(count(*) AS BIGINT) AS rows
FROM application_train
GROUP BY TARGET
