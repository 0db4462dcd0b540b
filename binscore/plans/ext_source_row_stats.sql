-- Mean, sample deviation and count of the present external scores.
WITH s AS (
  SELECT SK_ID_CURR, EXT_SOURCE_1 AS e1, EXT_SOURCE_2 AS e2, EXT_SOURCE_3 AS e3,
         CAST(EXT_SOURCE_1 IS NOT NULL AS INTEGER) + CAST(EXT_SOURCE_2 IS NOT NULL AS INTEGER)
           + CAST(EXT_SOURCE_3 IS NOT NULL AS INTEGER) AS k
  FROM application_train
), m AS (
  SELECT *, (coalesce(e1, 0) + coalesce(e2, 0) + coalesce(e3, 0)) / nullif(CAST(k AS DOUBLE), 0) AS mean FROM s
)
SELECT SK_ID_CURR, mean AS EXT_SOURCE_MEAN,
       CASE WHEN k > 1 THEN sqrt((coalesce((e1 - mean) ^ 2, 0) + coalesce((e2 - mean) ^ 2, 0)
                                  + coalesce((e3 - mean) ^ 2, 0)) / (k - 1)) END AS EXT_SOURCE_STD,
       k AS EXT_SOURCE_COUNT
FROM m
