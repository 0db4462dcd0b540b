-- AUC and KS within each contract type; NULL for a one-class segment.
WITH scored AS (
  SELECT SK_ID_CURR, TARGET, NAME_CONTRACT_TYPE, round(1 - EXT_SOURCE_2, 2) AS score
  FROM application_train WHERE EXT_SOURCE_2 IS NOT NULL
), ladder AS (
  SELECT NAME_CONTRACT_TYPE AS segment, score, sum(TARGET) AS bad, sum(1 - TARGET) AS good
  FROM scored GROUP BY NAME_CONTRACT_TYPE, score
), cum AS (
  SELECT segment, score, bad, good,
         sum(good) OVER (PARTITION BY segment ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_good,
         sum(bad) OVER (PARTITION BY segment ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cbd,
         sum(good) OVER (PARTITION BY segment ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cgd,
         sum(bad) OVER (PARTITION BY segment) AS B, sum(good) OVER (PARTITION BY segment) AS G
  FROM ladder
)
SELECT segment, CAST(max(B) + max(G) AS BIGINT) AS n, CAST(max(B) AS BIGINT) AS n_bad,
       CASE WHEN max(B) > 0 AND max(G) > 0 THEN sum(bad * (cum_good - good / 2.0)) / (max(B) * max(G)) END AS auc,
       CASE WHEN max(B) > 0 AND max(G) > 0 THEN max(abs(cbd / B - cgd / G)) END AS ks
FROM cum GROUP BY segment
