-- IV and observed bin count of each application candidate.
WITH af AS (
  SELECT TARGET, SK_ID_CURR, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, AMT_GOODS_PRICE,
         REGION_POPULATION_RELATIVE, DAYS_REGISTRATION, DAYS_ID_PUBLISH, OWN_CAR_AGE, CNT_FAM_MEMBERS,
         CNT_CHILDREN, REGION_RATING_CLIENT, REGION_RATING_CLIENT_W_CITY, HOUR_APPR_PROCESS_START,
         EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR,
         FLAG_OWN_REALTY, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE,
         OCCUPATION_TYPE, ORGANIZATION_TYPE,
         -CAST(DAYS_BIRTH AS DOUBLE) / 365.25e0 AS AGE_YEARS,
         CAST(coalesce(DAYS_EMPLOYED = 365243, false) AS INTEGER) AS DAYS_EMPLOYED_ANOM,
         -CAST(nullif(DAYS_EMPLOYED, 365243) AS DOUBLE) / 365.25e0 AS EMPLOYED_YEARS,
         AMT_CREDIT / nullif(AMT_INCOME_TOTAL, 0) AS CREDIT_INCOME_RATIO,
         AMT_ANNUITY / nullif(AMT_INCOME_TOTAL, 0) AS ANNUITY_INCOME_RATIO,
         AMT_ANNUITY / nullif(AMT_CREDIT, 0) AS CREDIT_TERM,
         AMT_CREDIT / nullif(AMT_GOODS_PRICE, 0) AS CREDIT_GOODS_RATIO,
         AMT_INCOME_TOTAL / nullif(CNT_FAM_MEMBERS, 0) AS INCOME_PER_FAM_MEMBER,
         (coalesce(EXT_SOURCE_1, 0) + coalesce(EXT_SOURCE_2, 0) + coalesce(EXT_SOURCE_3, 0))
           / nullif(CAST(k AS DOUBLE), 0) AS EXT_SOURCE_MEAN,
         CASE WHEN k > 1 THEN sqrt((coalesce((EXT_SOURCE_1 - m) ^ 2, 0) + coalesce((EXT_SOURCE_2 - m) ^ 2, 0)
                                   + coalesce((EXT_SOURCE_3 - m) ^ 2, 0)) / (k - 1)) END AS EXT_SOURCE_STD,
         k AS EXT_SOURCE_COUNT
  FROM (
    SELECT *, (coalesce(EXT_SOURCE_1, 0) + coalesce(EXT_SOURCE_2, 0) + coalesce(EXT_SOURCE_3, 0))
                / nullif(CAST(k AS DOUBLE), 0) AS m
    FROM (
      SELECT *, CAST(EXT_SOURCE_1 IS NOT NULL AS INTEGER) + CAST(EXT_SOURCE_2 IS NOT NULL AS INTEGER)
                + CAST(EXT_SOURCE_3 IS NOT NULL AS INTEGER) AS k
      FROM application_train
    )
  )
), long AS (
  SELECT 0 AS pos, 'AMT_INCOME_TOTAL' AS feature, SK_ID_CURR, TARGET, CAST(AMT_INCOME_TOTAL AS DOUBLE) AS v FROM af
  UNION ALL SELECT 1 AS pos, 'AMT_CREDIT' AS feature, SK_ID_CURR, TARGET, CAST(AMT_CREDIT AS DOUBLE) AS v FROM af
  UNION ALL SELECT 2 AS pos, 'AMT_ANNUITY' AS feature, SK_ID_CURR, TARGET, CAST(AMT_ANNUITY AS DOUBLE) AS v FROM af
  UNION ALL SELECT 3 AS pos, 'AMT_GOODS_PRICE' AS feature, SK_ID_CURR, TARGET, CAST(AMT_GOODS_PRICE AS DOUBLE) AS v FROM af
  UNION ALL SELECT 4 AS pos, 'REGION_POPULATION_RELATIVE' AS feature, SK_ID_CURR, TARGET, CAST(REGION_POPULATION_RELATIVE AS DOUBLE) AS v FROM af
  UNION ALL SELECT 5 AS pos, 'DAYS_REGISTRATION' AS feature, SK_ID_CURR, TARGET, CAST(DAYS_REGISTRATION AS DOUBLE) AS v FROM af
  UNION ALL SELECT 6 AS pos, 'DAYS_ID_PUBLISH' AS feature, SK_ID_CURR, TARGET, CAST(DAYS_ID_PUBLISH AS DOUBLE) AS v FROM af
  UNION ALL SELECT 7 AS pos, 'OWN_CAR_AGE' AS feature, SK_ID_CURR, TARGET, CAST(OWN_CAR_AGE AS DOUBLE) AS v FROM af
  UNION ALL SELECT 8 AS pos, 'CNT_FAM_MEMBERS' AS feature, SK_ID_CURR, TARGET, CAST(CNT_FAM_MEMBERS AS DOUBLE) AS v FROM af
  UNION ALL SELECT 9 AS pos, 'CNT_CHILDREN' AS feature, SK_ID_CURR, TARGET, CAST(CNT_CHILDREN AS DOUBLE) AS v FROM af
  UNION ALL SELECT 10 AS pos, 'REGION_RATING_CLIENT' AS feature, SK_ID_CURR, TARGET, CAST(REGION_RATING_CLIENT AS DOUBLE) AS v FROM af
  UNION ALL SELECT 11 AS pos, 'REGION_RATING_CLIENT_W_CITY' AS feature, SK_ID_CURR, TARGET, CAST(REGION_RATING_CLIENT_W_CITY AS DOUBLE) AS v FROM af
  UNION ALL SELECT 12 AS pos, 'HOUR_APPR_PROCESS_START' AS feature, SK_ID_CURR, TARGET, CAST(HOUR_APPR_PROCESS_START AS DOUBLE) AS v FROM af
  UNION ALL SELECT 13 AS pos, 'EXT_SOURCE_1' AS feature, SK_ID_CURR, TARGET, CAST(EXT_SOURCE_1 AS DOUBLE) AS v FROM af
  UNION ALL SELECT 14 AS pos, 'EXT_SOURCE_2' AS feature, SK_ID_CURR, TARGET, CAST(EXT_SOURCE_2 AS DOUBLE) AS v FROM af
  UNION ALL SELECT 15 AS pos, 'EXT_SOURCE_3' AS feature, SK_ID_CURR, TARGET, CAST(EXT_SOURCE_3 AS DOUBLE) AS v FROM af
  UNION ALL SELECT 16 AS pos, 'AGE_YEARS' AS feature, SK_ID_CURR, TARGET, CAST(AGE_YEARS AS DOUBLE) AS v FROM af
  UNION ALL SELECT 17 AS pos, 'EMPLOYED_YEARS' AS feature, SK_ID_CURR, TARGET, CAST(EMPLOYED_YEARS AS DOUBLE) AS v FROM af
  UNION ALL SELECT 18 AS pos, 'CREDIT_INCOME_RATIO' AS feature, SK_ID_CURR, TARGET, CAST(CREDIT_INCOME_RATIO AS DOUBLE) AS v FROM af
  UNION ALL SELECT 19 AS pos, 'ANNUITY_INCOME_RATIO' AS feature, SK_ID_CURR, TARGET, CAST(ANNUITY_INCOME_RATIO AS DOUBLE) AS v FROM af
  UNION ALL SELECT 20 AS pos, 'CREDIT_TERM' AS feature, SK_ID_CURR, TARGET, CAST(CREDIT_TERM AS DOUBLE) AS v FROM af
  UNION ALL SELECT 21 AS pos, 'CREDIT_GOODS_RATIO' AS feature, SK_ID_CURR, TARGET, CAST(CREDIT_GOODS_RATIO AS DOUBLE) AS v FROM af
  UNION ALL SELECT 22 AS pos, 'INCOME_PER_FAM_MEMBER' AS feature, SK_ID_CURR, TARGET, CAST(INCOME_PER_FAM_MEMBER AS DOUBLE) AS v FROM af
  UNION ALL SELECT 23 AS pos, 'EXT_SOURCE_MEAN' AS feature, SK_ID_CURR, TARGET, CAST(EXT_SOURCE_MEAN AS DOUBLE) AS v FROM af
  UNION ALL SELECT 24 AS pos, 'EXT_SOURCE_STD' AS feature, SK_ID_CURR, TARGET, CAST(EXT_SOURCE_STD AS DOUBLE) AS v FROM af
  UNION ALL SELECT 25 AS pos, 'EXT_SOURCE_COUNT' AS feature, SK_ID_CURR, TARGET, CAST(EXT_SOURCE_COUNT AS DOUBLE) AS v FROM af
), ranked AS (
  SELECT pos, feature, v, row_number() OVER (PARTITION BY feature ORDER BY v) - 1 AS r,
         count(*) OVER (PARTITION BY feature) AS n
  FROM long WHERE v IS NOT NULL
), wanted AS (
  SELECT DISTINCT feature, n, i, ((n - 1) * i) // 10 AS lo, ((n - 1) * i) % 10 AS rem
  FROM ranked, range(0, 11) t(i)
), edges AS (
  SELECT w.feature, w.i, a.v + (w.rem / 10) * (b.v - a.v) AS e
  FROM wanted w
  JOIN ranked a ON a.feature = w.feature AND a.r = w.lo
  JOIN ranked b ON b.feature = w.feature AND b.r = CASE WHEN w.rem > 0 THEN w.lo + 1 ELSE w.lo END
), distinct_edges AS (
  SELECT feature, list_sort(list_distinct(list(e))) AS de FROM edges GROUP BY feature
), names AS (SELECT * FROM (VALUES (0, 'AMT_INCOME_TOTAL'), (1, 'AMT_CREDIT'), (2, 'AMT_ANNUITY'), (3, 'AMT_GOODS_PRICE'), (4, 'REGION_POPULATION_RELATIVE'), (5, 'DAYS_REGISTRATION'), (6, 'DAYS_ID_PUBLISH'), (7, 'OWN_CAR_AGE'), (8, 'CNT_FAM_MEMBERS'), (9, 'CNT_CHILDREN'), (10, 'REGION_RATING_CLIENT'), (11, 'REGION_RATING_CLIENT_W_CITY'), (12, 'HOUR_APPR_PROCESS_START'), (13, 'EXT_SOURCE_1'), (14, 'EXT_SOURCE_2'), (15, 'EXT_SOURCE_3'), (16, 'AGE_YEARS'), (17, 'EMPLOYED_YEARS'), (18, 'CREDIT_INCOME_RATIO'), (19, 'ANNUITY_INCOME_RATIO'), (20, 'CREDIT_TERM'), (21, 'CREDIT_GOODS_RATIO'), (22, 'INCOME_PER_FAM_MEMBER'), (23, 'EXT_SOURCE_MEAN'), (24, 'EXT_SOURCE_STD'), (25, 'EXT_SOURCE_COUNT')) t(pos, feature)), cuts AS (
  SELECT n.pos, n.feature,
         CASE WHEN len(d.de) >= 3 THEN d.de[2:len(d.de) - 1] ELSE CAST([] AS DOUBLE[]) END AS cuts
  FROM names n LEFT JOIN distinct_edges d ON d.feature = n.feature
), labelled AS (
  SELECT l.feature, l.TARGET,
         CASE WHEN l.v IS NULL THEN 'Missing' ELSE CAST(len(list_filter(c.cuts, lambda x: x < l.v)) AS VARCHAR) END AS bin,
         CASE WHEN l.v IS NULL THEN NULL ELSE len(list_filter(c.cuts, lambda x: x < l.v)) END AS idx, c.cuts
  FROM long l JOIN cuts c ON c.feature = l.feature
  UNION ALL
  SELECT feature, TARGET, label AS bin, NULL AS idx, NULL AS cuts FROM (
    SELECT 0 AS pos, 'NAME_CONTRACT_TYPE' AS feature, SK_ID_CURR, TARGET, coalesce(CAST(NAME_CONTRACT_TYPE AS VARCHAR), 'Missing') AS label FROM af
  UNION ALL SELECT 1 AS pos, 'CODE_GENDER' AS feature, SK_ID_CURR, TARGET, coalesce(CAST(CODE_GENDER AS VARCHAR), 'Missing') AS label FROM af
  UNION ALL SELECT 2 AS pos, 'FLAG_OWN_CAR' AS feature, SK_ID_CURR, TARGET, coalesce(CAST(FLAG_OWN_CAR AS VARCHAR), 'Missing') AS label FROM af
  UNION ALL SELECT 3 AS pos, 'FLAG_OWN_REALTY' AS feature, SK_ID_CURR, TARGET, coalesce(CAST(FLAG_OWN_REALTY AS VARCHAR), 'Missing') AS label FROM af
  UNION ALL SELECT 4 AS pos, 'NAME_INCOME_TYPE' AS feature, SK_ID_CURR, TARGET, coalesce(CAST(NAME_INCOME_TYPE AS VARCHAR), 'Missing') AS label FROM af
  UNION ALL SELECT 5 AS pos, 'NAME_EDUCATION_TYPE' AS feature, SK_ID_CURR, TARGET, coalesce(CAST(NAME_EDUCATION_TYPE AS VARCHAR), 'Missing') AS label FROM af
  UNION ALL SELECT 6 AS pos, 'NAME_FAMILY_STATUS' AS feature, SK_ID_CURR, TARGET, coalesce(CAST(NAME_FAMILY_STATUS AS VARCHAR), 'Missing') AS label FROM af
  UNION ALL SELECT 7 AS pos, 'NAME_HOUSING_TYPE' AS feature, SK_ID_CURR, TARGET, coalesce(CAST(NAME_HOUSING_TYPE AS VARCHAR), 'Missing') AS label FROM af
  UNION ALL SELECT 8 AS pos, 'OCCUPATION_TYPE' AS feature, SK_ID_CURR, TARGET, coalesce(CAST(OCCUPATION_TYPE AS VARCHAR), 'Missing') AS label FROM af
  UNION ALL SELECT 9 AS pos, 'ORGANIZATION_TYPE' AS feature, SK_ID_CURR, TARGET, coalesce(CAST(ORGANIZATION_TYPE AS VARCHAR), 'Missing') AS label FROM af
  UNION ALL SELECT 10 AS pos, 'DAYS_EMPLOYED_ANOM' AS feature, SK_ID_CURR, TARGET, coalesce(CAST(DAYS_EMPLOYED_ANOM AS VARCHAR), 'Missing') AS label FROM af
  )
), counts AS (
  SELECT feature, bin, any_value(idx) AS idx, any_value(cuts) AS cuts,
         CAST(count(*) AS BIGINT) AS n, CAST(sum(TARGET) AS BIGINT) AS bad
  FROM labelled GROUP BY feature, bin
), fitted AS (
  SELECT feature, bin, idx, cuts, n, bad, n - bad AS good,
         count(*) OVER (PARTITION BY feature) AS k,
         sum(bad) OVER (PARTITION BY feature) AS tb,
         sum(n - bad) OVER (PARTITION BY feature) AS tg
  FROM counts
), woe AS (
  SELECT feature, bin,
         CASE WHEN idx IS NULL THEN NULL WHEN idx = 0 THEN CAST('-Infinity' AS DOUBLE) ELSE cuts[idx] END AS lower,
         CASE WHEN idx IS NULL THEN NULL WHEN idx = len(cuts) THEN CAST('Infinity' AS DOUBLE) ELSE cuts[idx + 1] END AS upper,
         n, bad, good,
         (good + 0.5e0) / (tg + 0.5e0 * k) AS dg, (bad + 0.5e0) / (tb + 0.5e0 * k) AS db
  FROM fitted
)
SELECT feature, sum((dg - db) * ln(dg / db)) AS iv, CAST(count(*) AS INTEGER) AS n_bins FROM woe GROUP BY feature
