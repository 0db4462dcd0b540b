-- Tie-aware AUC over distinct ascending scores.
WITH scored AS (
  SELECT SK_ID_CURR, TARGET, NAME_CONTRACT_TYPE, round(1 - EXT_SOURCE_2, 2) AS score
  FROM application_train WHERE EXT_SOURCE_2 IS NOT NULL
), ladder AS (
  SELECT score, sum(TARGET) AS bad, sum(1 - TARGET) AS good FROM scored GROUP BY score
), cum AS (
  SELECT score, bad, good,
         sum(good) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_good,
         sum(bad) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_bad_desc,
         sum(good) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_good_desc,
         sum(bad) OVER () AS B, sum(good) OVER () AS G
  FROM ladder
)
SELECT sum(bad * (cum_good - good / 2.0)) / (max(B) * max(G)) AS auc,
       CAST(max(B) AS BIGINT) AS n_bad, CAST(max(G) AS BIGINT) AS n_good
FROM cum
