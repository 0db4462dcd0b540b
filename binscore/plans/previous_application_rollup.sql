-- Earlier applications per applicant.
SELECT SK_ID_CURR, CAST(count(*) AS BIGINT) AS PREV_APP_COUNT,
       avg(CAST(coalesce(NAME_CONTRACT_STATUS = 'Approved', false) AS INTEGER)) AS PREV_APPROVED_SHARE,
       avg(CAST(coalesce(NAME_CONTRACT_STATUS = 'Refused', false) AS INTEGER)) AS PREV_REFUSED_SHARE,
       avg(AMT_APPLICATION) AS PREV_AMT_APPLICATION_MEAN,
       avg(AMT_CREDIT) AS PREV_AMT_CREDIT_MEAN,
       max(DAYS_DECISION) AS PREV_DAYS_DECISION_MAX
FROM previous_application GROUP BY SK_ID_CURR
