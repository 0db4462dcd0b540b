-- Balance over limit per card row, NULL for a zero or NULL limit.
SELECT SK_ID_PREV, SK_ID_CURR, MONTHS_BALANCE,
       AMT_BALANCE / nullif(AMT_CREDIT_LIMIT_ACTUAL, 0) AS UTILIZATION
FROM credit_card_balance
