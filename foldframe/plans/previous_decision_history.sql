-- Per applicant: shares of approved and declined earlier applications (statuses matched exactly,
-- over known statuses) and the latest decision and decline days.
SELECT SK_ID_CURR,
       CAST(count(*) AS BIGINT) AS APPLICATIONS,
       CAST(count(NAME_CONTRACT_STATUS) AS BIGINT) AS DECIDED,
       avg(CASE WHEN NAME_CONTRACT_STATUS IS NULL THEN NULL WHEN NAME_CONTRACT_STATUS = 'Approved' THEN 1.0 ELSE 0.0 END) AS APPROVED_SHARE,
       avg(CASE WHEN NAME_CONTRACT_STATUS IS NULL THEN NULL WHEN NAME_CONTRACT_STATUS = 'Declined' THEN 1.0 ELSE 0.0 END) AS DECLINED_SHARE,
       max(DAYS_DECISION) AS LAST_DECISION_DAYS,
       max(CASE WHEN NAME_CONTRACT_STATUS = 'Declined' THEN DAYS_DECISION END) AS LAST_DECLINE_DAYS
FROM previous_application
WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR
