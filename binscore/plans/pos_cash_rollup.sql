-- Days past due and mean term of cash-loan monthly rows per applicant.
SELECT SK_ID_CURR, max(SK_DPD) AS POS_DPD_MAX, avg(SK_DPD) AS POS_DPD_MEAN,
       max(SK_DPD_DEF) AS POS_DPD_DEF_MAX, avg(CNT_INSTALMENT) AS POS_CNT_INSTALMENT_MEAN
FROM pos_cash_balance GROUP BY SK_ID_CURR
