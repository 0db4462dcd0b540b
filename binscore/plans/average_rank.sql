-- Ascending rank of the risk score, tied scores sharing their mean rank.
WITH scored AS (
  SELECT SK_ID_CURR, TARGET, NAME_CONTRACT_TYPE, round(1 - EXT_SOURCE_2, 2) AS score
  FROM application_train WHERE EXT_SOURCE_2 IS NOT NULL
)
SELECT SK_ID_CURR, score,
       (rank() OVER (ORDER BY score) + count(*) OVER (PARTITION BY score) - 1 + rank() OVER (ORDER BY score)) / 2.0 AS rank
FROM scored
