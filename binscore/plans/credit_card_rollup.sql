-- Card balances, mean row utilisation and worst days past due per applicant.
SELECT SK_ID_CURR, avg(AMT_BALANCE) AS CC_BALANCE_MEAN, max(AMT_BALANCE) AS CC_BALANCE_MAX,
       avg(AMT_BALANCE / nullif(AMT_CREDIT_LIMIT_ACTUAL, 0)) AS CC_UTILIZATION_MEAN,
       max(SK_DPD) AS CC_DPD_MAX
FROM credit_card_balance GROUP BY SK_ID_CURR
