-- Most frequent training value per categorical, ties to the smallest text.
WITH split AS (
  SELECT *, row_number() OVER (PARTITION BY TARGET ORDER BY md5('42:' || CAST(SK_ID_CURR AS VARCHAR))) AS rn,
         count(*) OVER (PARTITION BY TARGET) AS n_class
  FROM application_train
), train AS (SELECT * FROM split WHERE rn > ceil(0.2e0 * n_class)), long AS (
  SELECT 0 AS pos, 'NAME_CONTRACT_TYPE' AS feature, NAME_CONTRACT_TYPE AS v FROM train
  UNION ALL SELECT 1, 'CODE_GENDER', CODE_GENDER FROM train
  UNION ALL SELECT 2, 'FLAG_OWN_CAR', FLAG_OWN_CAR FROM train
  UNION ALL SELECT 3, 'FLAG_OWN_REALTY', FLAG_OWN_REALTY FROM train
  UNION ALL SELECT 4, 'NAME_INCOME_TYPE', NAME_INCOME_TYPE FROM train
  UNION ALL SELECT 5, 'NAME_EDUCATION_TYPE', NAME_EDUCATION_TYPE FROM train
  UNION ALL SELECT 6, 'NAME_FAMILY_STATUS', NAME_FAMILY_STATUS FROM train
  UNION ALL SELECT 7, 'NAME_HOUSING_TYPE', NAME_HOUSING_TYPE FROM train
  UNION ALL SELECT 8, 'OCCUPATION_TYPE', OCCUPATION_TYPE FROM train
  UNION ALL SELECT 9, 'ORGANIZATION_TYPE', ORGANIZATION_TYPE FROM train
), counts AS (
  SELECT pos, feature, v, count(*) AS c FROM long WHERE v IS NOT NULL GROUP BY pos, feature, v
), ranked AS (
  SELECT pos, feature, v, row_number() OVER (PARTITION BY feature ORDER BY c DESC, v COLLATE "binary") AS rk FROM counts
)
SELECT feature, v AS mode FROM ranked WHERE rk = 1 ORDER BY pos
