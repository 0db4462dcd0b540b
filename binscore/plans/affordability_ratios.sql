-- Ratios that are NULL on a NULL side or a zero denominator.
SELECT SK_ID_CURR,
       AMT_CREDIT / nullif(AMT_INCOME_TOTAL, 0) AS CREDIT_INCOME_RATIO,
       AMT_ANNUITY / nullif(AMT_INCOME_TOTAL, 0) AS ANNUITY_INCOME_RATIO,
       AMT_ANNUITY / nullif(AMT_CREDIT, 0) AS CREDIT_TERM,
       AMT_CREDIT / nullif(AMT_GOODS_PRICE, 0) AS CREDIT_GOODS_RATIO,
       AMT_INCOME_TOTAL / nullif(CNT_FAM_MEMBERS, 0) AS INCOME_PER_FAM_MEMBER
FROM application_train
