-- Class weights n / (2 n_class) on the training split.
WITH split AS (
  SELECT *, row_number() OVER (PARTITION BY TARGET ORDER BY md5('42:' || CAST(SK_ID_CURR AS VARCHAR))) AS rn,
         count(*) OVER (PARTITION BY TARGET) AS n_class
  FROM application_train
), train AS (SELECT * FROM split WHERE rn > ceil(0.2e0 * n_class))
SELECT TARGET, CAST(count(*) AS BIGINT) AS n_class, sum(count(*)) OVER () / (2.0 * count(*)) AS weight
FROM train GROUP BY TARGET
