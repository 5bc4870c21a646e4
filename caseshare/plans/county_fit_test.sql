-- Per census county: Pearson goodness-of-fit of the 12 group counts against census shares.
WITH RECURSIVE eligible AS (
  SELECT state_fips_code, county_fips_code, res_state, release_ts,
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
groups(sex_race, graph_name) AS (VALUES
  ('WA_MALE', 'White (M)'),
  ('WA_FEMALE', 'White (F)'),
  ('BA_MALE', 'Black (M)'),
  ('BA_FEMALE', 'Black (F)'),
  ('IA_MALE', 'American Indian/Alaska Native (M)'),
  ('IA_FEMALE', 'American Indian/Alaska Native (F)'),
  ('AA_MALE', 'Asian (M)'),
  ('AA_FEMALE', 'Asian (F)'),
  ('NA_MALE', 'Native Hawaiian/Other Pacific Islander (M)'),
  ('NA_FEMALE', 'Native Hawaiian/Other Pacific Islander (F)'),
  ('TOM_MALE', 'Multiple/Other (M)'),
  ('TOM_FEMALE', 'Multiple/Other (F)')
),
residents AS (
  SELECT CAST(TRY_CAST(STATE AS INTEGER) * 1000 + TRY_CAST(COUNTY AS INTEGER) AS INTEGER) AS FIPS,
         STATE, COUNTY, min(STNAME) AS STNAME, min(CTYNAME) AS CTYNAME,
         CAST(CASE WHEN count(TOT_POP) = count(*) THEN sum(TOT_POP) END AS BIGINT) AS TOT_POP,
         CAST(CASE WHEN count(TOT_MALE) = count(*) THEN sum(TOT_MALE) END AS BIGINT) AS TOT_MALE,
         CAST(CASE WHEN count(TOT_FEMALE) = count(*) THEN sum(TOT_FEMALE) END AS BIGINT) AS TOT_FEMALE,
         CAST(CASE WHEN count(WA_MALE) = count(*) THEN sum(WA_MALE) END AS BIGINT) AS WA_MALE,
         CAST(CASE WHEN count(WA_FEMALE) = count(*) THEN sum(WA_FEMALE) END AS BIGINT) AS WA_FEMALE,
         CAST(CASE WHEN count(BA_MALE) = count(*) THEN sum(BA_MALE) END AS BIGINT) AS BA_MALE,
         CAST(CASE WHEN count(BA_FEMALE) = count(*) THEN sum(BA_FEMALE) END AS BIGINT) AS BA_FEMALE,
         CAST(CASE WHEN count(IA_MALE) = count(*) THEN sum(IA_MALE) END AS BIGINT) AS IA_MALE,
         CAST(CASE WHEN count(IA_FEMALE) = count(*) THEN sum(IA_FEMALE) END AS BIGINT) AS IA_FEMALE,
         CAST(CASE WHEN count(AA_MALE) = count(*) THEN sum(AA_MALE) END AS BIGINT) AS AA_MALE,
         CAST(CASE WHEN count(AA_FEMALE) = count(*) THEN sum(AA_FEMALE) END AS BIGINT) AS AA_FEMALE,
         CAST(CASE WHEN count(NA_MALE) = count(*) THEN sum(NA_MALE) END AS BIGINT) AS NA_MALE,
         CAST(CASE WHEN count(NA_FEMALE) = count(*) THEN sum(NA_FEMALE) END AS BIGINT) AS NA_FEMALE,
         CAST(CASE WHEN count(TOM_MALE) = count(*) THEN sum(TOM_MALE) END AS BIGINT) AS TOM_MALE,
         CAST(CASE WHEN count(TOM_FEMALE) = count(*) THEN sum(TOM_FEMALE) END AS BIGINT) AS TOM_FEMALE
  FROM county_population WHERE YEAR = 12 AND AGEGRP BETWEEN 4 AND 18
  GROUP BY STATE, COUNTY
),
residents_long AS (
  SELECT r.FIPS, r.CTYNAME, r.STNAME, g.sex_race, g.graph_name, r.TOT_POP,
         CASE g.sex_race WHEN 'WA_MALE' THEN r.WA_MALE WHEN 'WA_FEMALE' THEN r.WA_FEMALE WHEN 'BA_MALE' THEN r.BA_MALE WHEN 'BA_FEMALE' THEN r.BA_FEMALE WHEN 'IA_MALE' THEN r.IA_MALE WHEN 'IA_FEMALE' THEN r.IA_FEMALE WHEN 'AA_MALE' THEN r.AA_MALE WHEN 'AA_FEMALE' THEN r.AA_FEMALE WHEN 'NA_MALE' THEN r.NA_MALE WHEN 'NA_FEMALE' THEN r.NA_FEMALE WHEN 'TOM_MALE' THEN r.TOM_MALE WHEN 'TOM_FEMALE' THEN r.TOM_FEMALE END AS population
  FROM residents r CROSS JOIN groups g
),
counts AS (
  SELECT county_fips_code AS geo, sex_race, count(*) AS n FROM eligible GROUP BY ALL
),
totals AS (
  SELECT geo, sum(n) AS total FROM counts  GROUP BY geo
),
comparison AS (
  SELECT r.FIPS, r.CTYNAME, r.STNAME, r.sex_race, r.graph_name, r.population, COALESCE(c.n, 0) AS observed_count,
         r.population / NULLIF(r.TOT_POP, 0) AS census_share,
         COALESCE(c.n, 0) / NULLIF(COALESCE(t.total, 0), 0) AS observed_share
  FROM residents_long r
  LEFT JOIN counts c ON c.geo = r.FIPS AND c.sex_race = r.sex_race
  LEFT JOIN totals t ON t.geo = r.FIPS
),
cells AS (
  SELECT FIPS, sex_race, CAST(observed_count AS DOUBLE) AS O, census_share AS s,
         sum(observed_count) OVER (PARTITION BY FIPS) * census_share AS E,
         sum(observed_count) OVER (PARTITION BY FIPS) AS N
  FROM comparison
),
summary AS (
  SELECT FIPS, max(N) AS N,
         count(*) FILTER (WHERE NOT (COALESCE(E = 0, false) AND O = 0)) AS cells,
         count(*) FILTER (WHERE O > 0 AND COALESCE(E = 0, false)) AS zero_expected,
         count(*) FILTER (WHERE s IS NULL) AS null_share,
         sum(CASE WHEN NOT (COALESCE(E = 0, false) AND O = 0) AND E > 0 THEN (O - E) * (O - E) / E END) AS stat
  FROM cells GROUP BY FIPS
),
tested AS (
  SELECT FIPS, stat, cells - 1 AS dof,
         CASE WHEN COALESCE(N, 0) = 0 THEN 'no_cases' WHEN zero_expected > 0 THEN 'zero_expected'
              WHEN cells <= 1 THEN 'single_level' WHEN null_share > 0 THEN 'no_census' ELSE 'ok' END AS status
  FROM summary
),
params AS (
  SELECT FIPS, dof / 2.0 AS a, stat / 2.0 AS z FROM tested WHERE status = 'ok' AND stat > 0
),
lower_tail AS (
  SELECT p.FIPS, 1 - sum(exp(-p.z + (p.a + t.k) * ln(p.z) - lgamma(p.a + t.k + 1))) AS p
  FROM params p CROSS JOIN range(0, 20000) AS t(k)
  WHERE p.z < p.a + 1
  GROUP BY p.FIPS
),
fraction AS (
  SELECT FIPS, a, z, 400 AS i, CAST(0.0 AS DOUBLE) AS acc FROM params WHERE z >= a + 1
  UNION ALL
  SELECT FIPS, a, z, i - 1, -(i * (i - a)) / (z + 2 * i + 1 - a + acc) FROM fraction WHERE i >= 1
),
upper_tail AS (
  SELECT FIPS, exp(a * ln(z) - z - lgamma(a)) / (z + 1 - a + acc) AS p FROM fraction WHERE i = 0
),
tail AS (
  SELECT FIPS, p FROM lower_tail UNION ALL SELECT FIPS, p FROM upper_tail
),
fit AS (
  SELECT s.FIPS, CASE WHEN s.status = 'ok' THEN s.stat END AS statistic,
         CASE WHEN s.status = 'ok' THEN CAST(s.dof AS INTEGER) END AS dof,
         CASE WHEN s.status = 'ok' THEN CASE WHEN s.stat = 0 THEN 1.0 ELSE greatest(least(t.p, 1.0), 0.0) END END AS p_value, s.status
  FROM tested s LEFT JOIN tail t ON t.FIPS = s.FIPS
)
SELECT FIPS, statistic, dof, p_value, status FROM fit
