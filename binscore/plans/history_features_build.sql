-- One row of 28 history features per applicant with any history.
WITH bb AS (
  SELECT SK_ID_BUREAU, max(CASE WHEN STATUS IN ('1', '2', '3', '4', '5') THEN 1 ELSE 0 END) AS d
  FROM bureau_balance GROUP BY SK_ID_BUREAU
), b AS (
SELECT b.SK_ID_CURR, CAST(count(*) AS BIGINT) AS BUREAU_COUNT,
       avg(CAST(coalesce(b.CREDIT_ACTIVE = 'Active', false) AS INTEGER)) AS BUREAU_ACTIVE_SHARE,
       min(b.DAYS_CREDIT) AS BUREAU_DAYS_CREDIT_MIN, avg(b.DAYS_CREDIT) AS BUREAU_DAYS_CREDIT_MEAN,
       max(b.CREDIT_DAY_OVERDUE) AS BUREAU_OVERDUE_MAX, avg(b.CREDIT_DAY_OVERDUE) AS BUREAU_OVERDUE_MEAN,
       coalesce(sum(b.AMT_CREDIT_SUM), 0) AS BUREAU_CREDIT_SUM_TOTAL,
       coalesce(sum(b.AMT_CREDIT_SUM_DEBT), 0) AS BUREAU_CREDIT_SUM_DEBT_TOTAL,
       avg(bb.d) AS BUREAU_EVER_DELINQUENT_SHARE
FROM bureau b LEFT JOIN bb ON b.SK_ID_BUREAU = bb.SK_ID_BUREAU
GROUP BY b.SK_ID_CURR
), p AS (
SELECT SK_ID_CURR, CAST(count(*) AS BIGINT) AS PREV_APP_COUNT,
       avg(CAST(coalesce(NAME_CONTRACT_STATUS = 'Approved', false) AS INTEGER)) AS PREV_APPROVED_SHARE,
       avg(CAST(coalesce(NAME_CONTRACT_STATUS = 'Refused', false) AS INTEGER)) AS PREV_REFUSED_SHARE,
       avg(AMT_APPLICATION) AS PREV_AMT_APPLICATION_MEAN,
       avg(AMT_CREDIT) AS PREV_AMT_CREDIT_MEAN,
       max(DAYS_DECISION) AS PREV_DAYS_DECISION_MAX
FROM previous_application GROUP BY SK_ID_CURR
), pc AS (
SELECT SK_ID_CURR, max(SK_DPD) AS POS_DPD_MAX, avg(SK_DPD) AS POS_DPD_MEAN,
       max(SK_DPD_DEF) AS POS_DPD_DEF_MAX, avg(CNT_INSTALMENT) AS POS_CNT_INSTALMENT_MEAN
FROM pos_cash_balance GROUP BY SK_ID_CURR
), cc AS (
SELECT SK_ID_CURR, avg(AMT_BALANCE) AS CC_BALANCE_MEAN, max(AMT_BALANCE) AS CC_BALANCE_MAX,
       avg(AMT_BALANCE / nullif(AMT_CREDIT_LIMIT_ACTUAL, 0)) AS CC_UTILIZATION_MEAN,
       max(SK_DPD) AS CC_DPD_MAX
FROM credit_card_balance GROUP BY SK_ID_CURR
), i AS (
SELECT SK_ID_CURR, CAST(count(AMT_INSTALMENT) AS BIGINT) AS INSTAL_COUNT,
       avg(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT) AS INSTAL_DAYS_LATE_MEAN,
       max(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT) AS INSTAL_DAYS_LATE_MAX,
       avg(AMT_INSTALMENT - AMT_PAYMENT) AS INSTAL_SHORTFALL_MEAN,
       coalesce(sum(AMT_INSTALMENT - AMT_PAYMENT), 0) AS INSTAL_SHORTFALL_SUM
FROM installments_payments GROUP BY SK_ID_CURR
), keys AS (
  SELECT SK_ID_CURR FROM bureau UNION SELECT SK_ID_CURR FROM previous_application
  UNION SELECT SK_ID_CURR FROM pos_cash_balance UNION SELECT SK_ID_CURR FROM credit_card_balance
  UNION SELECT SK_ID_CURR FROM installments_payments
), h AS (
  SELECT k.SK_ID_CURR,
         b.* EXCLUDE (SK_ID_CURR), p.* EXCLUDE (SK_ID_CURR), pc.* EXCLUDE (SK_ID_CURR),
         cc.* EXCLUDE (SK_ID_CURR), i.* EXCLUDE (SK_ID_CURR)
  FROM keys k
  LEFT JOIN b ON b.SK_ID_CURR = k.SK_ID_CURR LEFT JOIN p ON p.SK_ID_CURR = k.SK_ID_CURR
  LEFT JOIN pc ON pc.SK_ID_CURR = k.SK_ID_CURR LEFT JOIN cc ON cc.SK_ID_CURR = k.SK_ID_CURR
  LEFT JOIN i ON i.SK_ID_CURR = k.SK_ID_CURR
)
SELECT * FROM h
