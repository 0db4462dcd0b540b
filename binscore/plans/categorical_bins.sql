-- Exact-text bin label per applicant and categorical candidate.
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
)
SELECT SK_ID_CURR, feature, label FROM (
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
