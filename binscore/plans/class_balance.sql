-- Count and share of each outcome.
SELECT TARGET, CAST(count(*) AS BIGINT) AS n, CAST(sum(count(*)) OVER () AS BIGINT) AS total,
       count(*) / sum(count(*)) OVER () AS share
FROM application_train GROUP BY TARGET
