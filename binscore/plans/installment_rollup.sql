-- Instalment count, lateness and shortfall per applicant; an all-NULL sum is 0.
SELECT SK_ID_CURR, CAST(count(AMT_INSTALMENT) AS BIGINT) AS INSTAL_COUNT,
       avg(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT) AS INSTAL_DAYS_LATE_MEAN,
       max(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT) AS INSTAL_DAYS_LATE_MAX,
       avg(AMT_INSTALMENT - AMT_PAYMENT) AS INSTAL_SHORTFALL_MEAN,
       coalesce(sum(AMT_INSTALMENT - AMT_PAYMENT), 0) AS INSTAL_SHORTFALL_SUM
FROM installments_payments GROUP BY SK_ID_CURR
