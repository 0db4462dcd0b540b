-- Days late and amount short per payment row.
SELECT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_NUMBER,
       DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT AS DAYS_LATE,
       AMT_INSTALMENT - AMT_PAYMENT AS SHORTFALL
FROM installments_payments
