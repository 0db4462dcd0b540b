-- Months with a status and ever-in-arrears flag per bureau credit.
SELECT SK_ID_BUREAU, CAST(count(STATUS) AS BIGINT) AS BB_MONTHS_COUNT,
       CAST(max(CASE WHEN STATUS IN ('1', '2', '3', '4', '5') THEN 1 ELSE 0 END) AS INTEGER) AS BB_EVER_DELINQUENT
FROM bureau_balance GROUP BY SK_ID_BUREAU
