-- PSI of EXT_SOURCE_2 from training to new applicants on the training deciles, bins [lower, upper).
WITH e AS (SELECT EXT_SOURCE_2 AS v FROM application_train WHERE EXT_SOURCE_2 IS NOT NULL),
a AS (SELECT EXT_SOURCE_2 AS v FROM application_test WHERE EXT_SOURCE_2 IS NOT NULL),
ranked AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS r, count(*) OVER () AS n FROM e),
wanted AS (SELECT DISTINCT n, i, ((n - 1) * i) // 10 AS lo, ((n - 1) * i) % 10 AS rem FROM ranked, range(0, 11) t(i)),
edges AS (
  SELECT x.v + (w.rem / 10) * (y.v - x.v) AS edge
  FROM wanted w JOIN ranked x ON x.r = w.lo
  JOIN ranked y ON y.r = CASE WHEN w.rem > 0 THEN w.lo + 1 ELSE w.lo END
),
de AS (SELECT list_sort(list_distinct(list(edge))) AS d FROM edges),
cuts AS (SELECT CASE WHEN len(d) > 2 THEN d[2:len(d) - 1] ELSE CAST([] AS DOUBLE[]) END AS c FROM de),
bins AS (SELECT unnest(range(0, len(c) + 1)) AS b FROM cuts),
eb AS (SELECT len(list_filter(c, lambda x: x <= v)) AS b, count(*) AS cnt FROM e, cuts GROUP BY 1),
ab AS (SELECT len(list_filter(c, lambda x: x <= v)) AS b, count(*) AS cnt FROM a, cuts GROUP BY 1),
shares AS (
  SELECT coalesce(eb.cnt, 0) / (SELECT count(*) FROM e) AS es, coalesce(ab.cnt, 0) / (SELECT count(*) FROM a) AS as_
  FROM bins LEFT JOIN eb ON eb.b = bins.b LEFT JOIN ab ON ab.b = bins.b
)
SELECT sum((CASE WHEN as_ = 0 THEN 1e-4 ELSE as_ END - CASE WHEN es = 0 THEN 1e-4 ELSE es END)
           * ln(CASE WHEN as_ = 0 THEN 1e-4 ELSE as_ END / CASE WHEN es = 0 THEN 1e-4 ELSE es END)) AS psi,
       CAST(count(*) AS INTEGER) AS n_bins
FROM shares
