-- Placeholder flag (0 for NULL) and employment days without the placeholder.
SELECT SK_ID_CURR,
       CAST(coalesce(DAYS_EMPLOYED = 365243, false) AS INTEGER) AS DAYS_EMPLOYED_ANOM,
       nullif(DAYS_EMPLOYED, 365243) AS DAYS_EMPLOYED_CLEAN
FROM application_train
