-- Per census state: the most over- and under-represented groups among eligible cases (gap =
-- observed share - census share; ties between groups go to the larger group key), the
-- dissimilarity index (half the sum of absolute gaps) and the rank by it (largest first, ties
-- by STATE, states without a dissimilarity last).
WITH eligible AS (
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
  SELECT TRY_CAST(STATE AS INTEGER) AS STATE, STNAME,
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
  GROUP BY TRY_CAST(STATE AS INTEGER), STNAME
),
residents_long AS (
  SELECT r.STATE, r.STNAME, g.sex_race, g.graph_name, r.TOT_POP,
         CASE g.sex_race WHEN 'WA_MALE' THEN r.WA_MALE WHEN 'WA_FEMALE' THEN r.WA_FEMALE WHEN 'BA_MALE' THEN r.BA_MALE WHEN 'BA_FEMALE' THEN r.BA_FEMALE WHEN 'IA_MALE' THEN r.IA_MALE WHEN 'IA_FEMALE' THEN r.IA_FEMALE WHEN 'AA_MALE' THEN r.AA_MALE WHEN 'AA_FEMALE' THEN r.AA_FEMALE WHEN 'NA_MALE' THEN r.NA_MALE WHEN 'NA_FEMALE' THEN r.NA_FEMALE WHEN 'TOM_MALE' THEN r.TOM_MALE WHEN 'TOM_FEMALE' THEN r.TOM_FEMALE END AS population
  FROM residents r CROSS JOIN groups g
),
counts AS (
  SELECT county_fips_code // 1000 AS geo, sex_race, count(*) AS n FROM eligible WHERE county_fips_code IS NOT NULL GROUP BY ALL
),
totals AS (
  SELECT geo, sum(n) AS total FROM counts  GROUP BY geo
),
comparison AS (
  SELECT r.STATE, r.STNAME, r.sex_race, r.graph_name, r.population, COALESCE(c.n, 0) AS observed_count,
         r.population / NULLIF(r.TOT_POP, 0) AS census_share,
         COALESCE(c.n, 0) / NULLIF(COALESCE(t.total, 0), 0) AS observed_share
  FROM residents_long r
  LEFT JOIN counts c ON c.geo = r.STATE AND c.sex_race = r.sex_race
  LEFT JOIN totals t ON t.geo = r.STATE
),
gaps AS (
  SELECT STATE, STNAME, sex_race, observed_share - census_share AS gap FROM comparison
),
states AS (
  SELECT DISTINCT c.STATE, c.STNAME, COALESCE(t.total, 0) AS observed_total
  FROM comparison c LEFT JOIN totals t ON t.geo = c.STATE
),
over AS (
  SELECT STATE, sex_race AS most_over_group, gap AS most_over_gap FROM (
    SELECT *, row_number() OVER (PARTITION BY STATE ORDER BY gap DESC, sex_race DESC) AS k
    FROM gaps WHERE gap IS NOT NULL) WHERE k = 1
),
under AS (
  SELECT STATE, sex_race AS most_under_group, gap AS most_under_gap FROM (
    SELECT *, row_number() OVER (PARTITION BY STATE ORDER BY gap ASC, sex_race ASC) AS k
    FROM gaps WHERE gap IS NOT NULL) WHERE k = 1
),
dissimilarity AS (
  SELECT STATE, sum(abs(gap)) / 2 AS dissimilarity FROM gaps WHERE gap IS NOT NULL GROUP BY STATE
),
summary AS (
  SELECT s.STATE, s.STNAME, s.observed_total, o.most_over_group, o.most_over_gap,
         u.most_under_group, u.most_under_gap, d.dissimilarity
  FROM states s
  LEFT JOIN over o ON o.STATE = s.STATE
  LEFT JOIN under u ON u.STATE = s.STATE
  LEFT JOIN dissimilarity d ON d.STATE = s.STATE
)
SELECT STATE, STNAME, observed_total, most_over_group, most_over_gap, most_under_group, most_under_gap,
       dissimilarity,
       CAST(row_number() OVER (ORDER BY dissimilarity DESC NULLS LAST, STATE ASC) AS INTEGER) AS disparity_rank
FROM summary
