-- Age and employment length in years; the 365243 placeholder gives NULL.
SELECT SK_ID_CURR,
       -CAST(DAYS_BIRTH AS DOUBLE) / 365.25e0 AS AGE_YEARS,
       -CAST(nullif(DAYS_EMPLOYED, 365243) AS DOUBLE) / 365.25e0 AS EMPLOYED_YEARS
FROM application_train
