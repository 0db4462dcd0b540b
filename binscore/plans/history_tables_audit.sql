SELECT 'bureau' AS table_name,
       (SELECT count(*) FROM bureau) AS n_rows,
       (SELECT count(*) FROM bureau) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bureau)) AS n_repeats,
       (SELECT count(*) FROM bureau WHERE (SK_ID_CURR IN (SELECT SK_ID_CURR FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test)) IS NOT TRUE) AS n_orphans,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM bureau WHERE SK_ID_CURR IN (SELECT SK_ID_CURR FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test))) AS n_clean
UNION ALL
SELECT 'bureau_balance' AS table_name,
       (SELECT count(*) FROM bureau_balance) AS n_rows,
       (SELECT count(*) FROM bureau_balance) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bureau_balance)) AS n_repeats,
       (SELECT count(*) FROM bureau_balance WHERE (SK_ID_BUREAU IN (SELECT SK_ID_BUREAU FROM bureau)) IS NOT TRUE) AS n_orphans,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM bureau_balance WHERE SK_ID_BUREAU IN (SELECT SK_ID_BUREAU FROM bureau))) AS n_clean
UNION ALL
SELECT 'previous_application' AS table_name,
       (SELECT count(*) FROM previous_application) AS n_rows,
       (SELECT count(*) FROM previous_application) - (SELECT count(*) FROM (SELECT DISTINCT * FROM previous_application)) AS n_repeats,
       (SELECT count(*) FROM previous_application WHERE (SK_ID_CURR IN (SELECT SK_ID_CURR FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test)) IS NOT TRUE) AS n_orphans,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM previous_application WHERE SK_ID_CURR IN (SELECT SK_ID_CURR FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test))) AS n_clean
UNION ALL
SELECT 'pos_cash_balance' AS table_name,
       (SELECT count(*) FROM pos_cash_balance) AS n_rows,
       (SELECT count(*) FROM pos_cash_balance) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pos_cash_balance)) AS n_repeats,
       (SELECT count(*) FROM pos_cash_balance WHERE (SK_ID_CURR IN (SELECT SK_ID_CURR FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test)) IS NOT TRUE) AS n_orphans,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM pos_cash_balance WHERE SK_ID_CURR IN (SELECT SK_ID_CURR FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test))) AS n_clean
UNION ALL
SELECT 'credit_card_balance' AS table_name,
       (SELECT count(*) FROM credit_card_balance) AS n_rows,
       (SELECT count(*) FROM credit_card_balance) - (SELECT count(*) FROM (SELECT DISTINCT * FROM credit_card_balance)) AS n_repeats,
       (SELECT count(*) FROM credit_card_balance WHERE (SK_ID_CURR IN (SELECT SK_ID_CURR FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test)) IS NOT TRUE) AS n_orphans,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM credit_card_balance WHERE SK_ID_CURR IN (SELECT SK_ID_CURR FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test))) AS n_clean
UNION ALL
SELECT 'installments_payments' AS table_name,
       (SELECT count(*) FROM installments_payments) AS n_rows,
       (SELECT count(*) FROM installments_payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM installments_payments)) AS n_repeats,
       (SELECT count(*) FROM installments_payments WHERE (SK_ID_CURR IN (SELECT SK_ID_CURR FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test)) IS NOT TRUE) AS n_orphans,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM installments_payments WHERE SK_ID_CURR IN (SELECT SK_ID_CURR FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test))) AS n_clean
