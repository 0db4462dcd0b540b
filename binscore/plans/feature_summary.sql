-- Count, mean, sample deviation, extremes and exact quartiles per numeric column.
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
  SELECT 0 AS pos, 'TARGET' AS feature, CAST(TARGET AS DOUBLE) AS v FROM af
  UNION ALL SELECT 1 AS pos, 'SK_ID_CURR' AS feature, CAST(SK_ID_CURR AS DOUBLE) AS v FROM af
  UNION ALL SELECT 2 AS pos, 'AMT_INCOME_TOTAL' AS feature, CAST(AMT_INCOME_TOTAL AS DOUBLE) AS v FROM af
  UNION ALL SELECT 3 AS pos, 'AMT_CREDIT' AS feature, CAST(AMT_CREDIT AS DOUBLE) AS v FROM af
  UNION ALL SELECT 4 AS pos, 'AMT_ANNUITY' AS feature, CAST(AMT_ANNUITY AS DOUBLE) AS v FROM af
  UNION ALL SELECT 5 AS pos, 'AMT_GOODS_PRICE' AS feature, CAST(AMT_GOODS_PRICE AS DOUBLE) AS v FROM af
  UNION ALL SELECT 6 AS pos, 'REGION_POPULATION_RELATIVE' AS feature, CAST(REGION_POPULATION_RELATIVE AS DOUBLE) AS v FROM af
  UNION ALL SELECT 7 AS pos, 'DAYS_REGISTRATION' AS feature, CAST(DAYS_REGISTRATION AS DOUBLE) AS v FROM af
  UNION ALL SELECT 8 AS pos, 'DAYS_ID_PUBLISH' AS feature, CAST(DAYS_ID_PUBLISH AS DOUBLE) AS v FROM af
  UNION ALL SELECT 9 AS pos, 'OWN_CAR_AGE' AS feature, CAST(OWN_CAR_AGE AS DOUBLE) AS v FROM af
  UNION ALL SELECT 10 AS pos, 'CNT_FAM_MEMBERS' AS feature, CAST(CNT_FAM_MEMBERS AS DOUBLE) AS v FROM af
  UNION ALL SELECT 11 AS pos, 'CNT_CHILDREN' AS feature, CAST(CNT_CHILDREN AS DOUBLE) AS v FROM af
  UNION ALL SELECT 12 AS pos, 'REGION_RATING_CLIENT' AS feature, CAST(REGION_RATING_CLIENT AS DOUBLE) AS v FROM af
  UNION ALL SELECT 13 AS pos, 'REGION_RATING_CLIENT_W_CITY' AS feature, CAST(REGION_RATING_CLIENT_W_CITY AS DOUBLE) AS v FROM af
  UNION ALL SELECT 14 AS pos, 'HOUR_APPR_PROCESS_START' AS feature, CAST(HOUR_APPR_PROCESS_START AS DOUBLE) AS v FROM af
  UNION ALL SELECT 15 AS pos, 'EXT_SOURCE_1' AS feature, CAST(EXT_SOURCE_1 AS DOUBLE) AS v FROM af
  UNION ALL SELECT 16 AS pos, 'EXT_SOURCE_2' AS feature, CAST(EXT_SOURCE_2 AS DOUBLE) AS v FROM af
  UNION ALL SELECT 17 AS pos, 'EXT_SOURCE_3' AS feature, CAST(EXT_SOURCE_3 AS DOUBLE) AS v FROM af
  UNION ALL SELECT 18 AS pos, 'AGE_YEARS' AS feature, CAST(AGE_YEARS AS DOUBLE) AS v FROM af
  UNION ALL SELECT 19 AS pos, 'DAYS_EMPLOYED_ANOM' AS feature, CAST(DAYS_EMPLOYED_ANOM AS DOUBLE) AS v FROM af
  UNION ALL SELECT 20 AS pos, 'EMPLOYED_YEARS' AS feature, CAST(EMPLOYED_YEARS AS DOUBLE) AS v FROM af
  UNION ALL SELECT 21 AS pos, 'CREDIT_INCOME_RATIO' AS feature, CAST(CREDIT_INCOME_RATIO AS DOUBLE) AS v FROM af
  UNION ALL SELECT 22 AS pos, 'ANNUITY_INCOME_RATIO' AS feature, CAST(ANNUITY_INCOME_RATIO AS DOUBLE) AS v FROM af
  UNION ALL SELECT 23 AS pos, 'CREDIT_TERM' AS feature, CAST(CREDIT_TERM AS DOUBLE) AS v FROM af
  UNION ALL SELECT 24 AS pos, 'CREDIT_GOODS_RATIO' AS feature, CAST(CREDIT_GOODS_RATIO AS DOUBLE) AS v FROM af
  UNION ALL SELECT 25 AS pos, 'INCOME_PER_FAM_MEMBER' AS feature, CAST(INCOME_PER_FAM_MEMBER AS DOUBLE) AS v FROM af
  UNION ALL SELECT 26 AS pos, 'EXT_SOURCE_MEAN' AS feature, CAST(EXT_SOURCE_MEAN AS DOUBLE) AS v FROM af
  UNION ALL SELECT 27 AS pos, 'EXT_SOURCE_STD' AS feature, CAST(EXT_SOURCE_STD AS DOUBLE) AS v FROM af
  UNION ALL SELECT 28 AS pos, 'EXT_SOURCE_COUNT' AS feature, CAST(EXT_SOURCE_COUNT AS DOUBLE) AS v FROM af
), ranked AS (
  SELECT pos, feature, v, row_number() OVER (PARTITION BY feature ORDER BY v) - 1 AS r,
         count(*) OVER (PARTITION BY feature) AS n
  FROM long WHERE v IS NOT NULL
), wanted AS (
  SELECT DISTINCT feature, n, i, ((n - 1) * i) // 4 AS lo, ((n - 1) * i) % 4 AS rem
  FROM ranked, range(1, 4) t(i)
), q AS (
  SELECT w.feature, w.i, a.v + (w.rem / 4) * (b.v - a.v) AS e
  FROM wanted w
  JOIN ranked a ON a.feature = w.feature AND a.r = w.lo
  JOIN ranked b ON b.feature = w.feature AND b.r = CASE WHEN w.rem > 0 THEN w.lo + 1 ELSE w.lo END
), m AS (
  SELECT pos, feature, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean,
         CASE WHEN count(v) > 1 THEN stddev_samp(v) END AS std, min(v) AS min, max(v) AS max
  FROM long GROUP BY pos, feature
)
SELECT m.feature, m.count, m.mean, m.std, m.min,
       max(CASE WHEN q.i = 1 THEN q.e END) AS p25, max(CASE WHEN q.i = 2 THEN q.e END) AS p50,
       max(CASE WHEN q.i = 3 THEN q.e END) AS p75, m.max
FROM m LEFT JOIN q ON q.feature = m.feature
GROUP BY m.pos, m.feature, m.count, m.mean, m.std, m.min, m.max ORDER BY m.pos
