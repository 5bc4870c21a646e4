-- One row: chi-square test of independence between case month and group over eligible cases
-- with a month (periods x groups table), with Cramer's V as the effect size.
WITH RECURSIVE eligible AS (
  SELECT case_month,
         CASE race WHEN 'White' THEN 'WA' WHEN 'Black' THEN 'BA'
                   WHEN 'American Indian/Alaska Native' THEN 'IA' WHEN 'Asian' THEN 'AA'
                   WHEN 'Native Hawaiian/Other Pacific Islander' THEN 'NA'
                   WHEN 'Multiple/Other' THEN 'TOM' END || '_' || upper(sex) AS sex_race
  FROM case_reports
  WHERE sex IN ('Male', 'Female')
    AND race IN ('White', 'Black', 'American Indian/Alaska Native', 'Asian',
                 'Native Hawaiian/Other Pacific Islander', 'Multiple/Other')
    AND age_group IS NOT NULL AND age_group <> '0 - 17 years'
),
cells AS (
  SELECT case_month AS x, sex_race AS y, count(*) AS n FROM eligible
  WHERE case_month IS NOT NULL GROUP BY ALL
),
margins AS (
  SELECT *, sum(n) OVER (PARTITION BY x) AS r, sum(n) OVER (PARTITION BY y) AS c,
         min(x) OVER () AS x1, min(y) OVER () AS y1
  FROM cells
),
summary AS (
  SELECT CAST(sum(n) AS DOUBLE) AS N, count(DISTINCT x) AS R, count(DISTINCT y) AS C,
         sum(n * n / (r * c)) AS S,
         CAST(sum(n) FILTER (WHERE x = x1 AND y = y1) AS DOUBLE) AS a,
         CAST(sum(n) FILTER (WHERE x = x1 AND y <> y1) AS DOUBLE) AS b,
         CAST(sum(n) FILTER (WHERE x <> x1 AND y = y1) AS DOUBLE) AS cc,
         CAST(sum(n) FILTER (WHERE x <> x1 AND y <> y1) AS DOUBLE) AS d
  FROM margins
),
tested AS (
  SELECT s.N, s.R, s.C,
         CASE WHEN s.R < 2 OR s.C < 2 THEN NULL
              WHEN s.R = 2 AND s.C = 2 THEN
                s.N * pow(greatest(abs(COALESCE(s.a, 0) * COALESCE(s.d, 0) - COALESCE(s.b, 0) * COALESCE(s.cc, 0)) - s.N / 2, 0), 2)
                / ((COALESCE(s.a, 0) + COALESCE(s.b, 0)) * (COALESCE(s.cc, 0) + COALESCE(s.d, 0))
                   * (COALESCE(s.a, 0) + COALESCE(s.cc, 0)) * (COALESCE(s.b, 0) + COALESCE(s.d, 0)))
              ELSE greatest(s.N * (s.S - 1), 0) END AS stat,
         (s.R - 1) * (s.C - 1) AS dof,
         CASE WHEN s.R < 2 OR s.C < 2 THEN 'single_level' ELSE 'ok' END AS status
  FROM summary s
),
params AS (
  SELECT dof / 2.0 AS a, stat / 2.0 AS z FROM tested WHERE status = 'ok' AND stat > 0
),
lower_tail AS (
  SELECT 1 - sum(exp(-p.z + (p.a + t.k) * ln(p.z) - lgamma(p.a + t.k + 1))) AS p
  FROM params p CROSS JOIN range(0, 20000) AS t(k)
  WHERE p.z < p.a + 1
  HAVING count(*) > 0
),
fraction AS (
  SELECT a, z, 400 AS i, CAST(0.0 AS DOUBLE) AS acc FROM params WHERE z >= a + 1
  UNION ALL
  SELECT a, z, i - 1, -(i * (i - a)) / (z + 2 * i + 1 - a + acc) FROM fraction WHERE i >= 1
),
upper_tail AS (
  SELECT exp(a * ln(z) - z - lgamma(a)) / (z + 1 - a + acc) AS p FROM fraction WHERE i = 0
),
tail AS (
  SELECT p FROM lower_tail UNION ALL SELECT p FROM upper_tail
)
SELECT CAST(s.R AS INTEGER) AS periods, CAST(s.C AS INTEGER) AS groups, CAST(s.N AS BIGINT) AS observed_total,
       s.stat AS statistic, CASE WHEN s.status = 'ok' THEN CAST(s.dof AS INTEGER) END AS dof,
       CASE WHEN s.status = 'ok' THEN CASE WHEN s.stat = 0 THEN 1.0 ELSE greatest(least(t.p, 1.0), 0.0) END END AS p_value,
       sqrt(s.stat / (s.N * (least(s.R, s.C) - 1))) AS cramers_v,
       s.status
FROM tested s LEFT JOIN tail t ON true
