-- Within each class, the first ceil(0.2 n) applicants by md5('42:' || id) are validation.
WITH r AS (
  SELECT SK_ID_CURR, TARGET,
         row_number() OVER (PARTITION BY TARGET ORDER BY md5('42:' || CAST(SK_ID_CURR AS VARCHAR))) AS rn,
         count(*) OVER (PARTITION BY TARGET) AS n
  FROM application_train
)
SELECT SK_ID_CURR, TARGET, rn <= ceil(0.2e0 * n) AS is_validation FROM r
