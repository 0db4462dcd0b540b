-- Each bureau credit with its monthly roll-up (NULL without balance rows).
WITH bb AS (
  SELECT SK_ID_BUREAU, CAST(count(STATUS) AS BIGINT) AS BB_MONTHS_COUNT,
         CAST(max(CASE WHEN STATUS IN ('1', '2', '3', '4', '5') THEN 1 ELSE 0 END) AS INTEGER) AS BB_EVER_DELINQUENT
  FROM bureau_balance GROUP BY SK_ID_BUREAU
)
SELECT b.SK_ID_BUREAU, b.SK_ID_CURR, bb.BB_MONTHS_COUNT, bb.BB_EVER_DELINQUENT
FROM bureau b LEFT JOIN bb ON b.SK_ID_BUREAU = bb.SK_ID_BUREAU
