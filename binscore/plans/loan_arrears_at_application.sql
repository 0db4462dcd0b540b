WITH payment_rows AS (
    SELECT DISTINCT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER,
           DAYS_INSTALMENT, AMT_INSTALMENT, DAYS_ENTRY_PAYMENT, AMT_PAYMENT
    FROM installments_payments
),
loans AS (
    SELECT SK_ID_PREV, SK_ID_CURR,
           coalesce(sum(AMT_PAYMENT) FILTER (WHERE DAYS_ENTRY_PAYMENT <= 0), 0) AS amount_paid
    FROM payment_rows GROUP BY ALL
),
instalments AS (
    SELECT DISTINCT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER,
           DAYS_INSTALMENT, AMT_INSTALMENT
    FROM payment_rows WHERE DAYS_INSTALMENT <= 0
),
owed AS (
    SELECT SK_ID_PREV, SK_ID_CURR, DAYS_INSTALMENT AS due_day,
           sum(coalesce(AMT_INSTALMENT, 0)) OVER (PARTITION BY SK_ID_PREV, SK_ID_CURR ORDER BY DAYS_INSTALMENT) AS owed_by_then,
           coalesce(AMT_INSTALMENT, 0) AS amount
    FROM instalments
)
SELECT l.SK_ID_PREV, l.SK_ID_CURR,
       count(o.due_day) AS n_due,
       coalesce(sum(o.amount), 0)::DOUBLE AS amount_due,
       l.amount_paid::DOUBLE AS amount_paid,
       CASE WHEN coalesce(sum(o.amount), 0) - l.amount_paid > 0.0005
            THEN coalesce(sum(o.amount), 0) - l.amount_paid ELSE 0 END::DOUBLE AS arrears,
       coalesce(-min(o.due_day) FILTER (WHERE o.owed_by_then - l.amount_paid > 0.0005), 0)::DOUBLE AS days_past_due
FROM loans l
LEFT JOIN owed o ON o.SK_ID_PREV = l.SK_ID_PREV AND o.SK_ID_CURR = l.SK_ID_CURR
GROUP BY l.SK_ID_PREV, l.SK_ID_CURR, l.amount_paid
