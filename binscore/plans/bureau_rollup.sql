-- Nine bureau features per applicant; all-NULL sums are 0.
WITH bb AS (
  SELECT SK_ID_BUREAU, max(CASE WHEN STATUS IN ('1', '2', '3', '4', '5') THEN 1 ELSE 0 END) AS d
  FROM bureau_balance GROUP BY SK_ID_BUREAU
)
SELECT b.SK_ID_CURR, CAST(count(*) AS BIGINT) AS BUREAU_COUNT,
       avg(CAST(coalesce(b.CREDIT_ACTIVE = 'Active', false) AS INTEGER)) AS BUREAU_ACTIVE_SHARE,
       min(b.DAYS_CREDIT) AS BUREAU_DAYS_CREDIT_MIN, avg(b.DAYS_CREDIT) AS BUREAU_DAYS_CREDIT_MEAN,
       max(b.CREDIT_DAY_OVERDUE) AS BUREAU_OVERDUE_MAX, avg(b.CREDIT_DAY_OVERDUE) AS BUREAU_OVERDUE_MEAN,
       coalesce(sum(b.AMT_CREDIT_SUM), 0) AS BUREAU_CREDIT_SUM_TOTAL,
       coalesce(sum(b.AMT_CREDIT_SUM_DEBT), 0) AS BUREAU_CREDIT_SUM_DEBT_TOTAL,
       avg(bb.d) AS BUREAU_EVER_DELINQUENT_SHARE
FROM bureau b LEFT JOIN bb ON b.SK_ID_BUREAU = bb.SK_ID_BUREAU
GROUP BY b.SK_ID_CURR
