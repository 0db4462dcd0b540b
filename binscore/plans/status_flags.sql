-- Exact-text status flags; a NULL status gives 0.
SELECT SK_ID_PREV, SK_ID_CURR,
       CAST(coalesce(NAME_CONTRACT_STATUS = 'Approved', false) AS INTEGER) AS IS_APPROVED,
       CAST(coalesce(NAME_CONTRACT_STATUS = 'Refused', false) AS INTEGER) AS IS_REFUSED
FROM previous_application
