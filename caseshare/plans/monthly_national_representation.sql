-- Per case month seen among eligible cases and per group: the month's case share beside the
-- 2019 national census share (ages 15 and over). Eligible cases without a month form a month
-- of their own (null). Every month carries all twelve groups, absent ones with count 0.
WITH eligible AS (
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
census_long AS (
  SELECT sex_race, population FROM county_population
  UNPIVOT INCLUDE NULLS (population FOR sex_race IN (WA_MALE, WA_FEMALE, BA_MALE, BA_FEMALE, IA_MALE, IA_FEMALE,
                                       AA_MALE, AA_FEMALE, NA_MALE, NA_FEMALE, TOM_MALE, TOM_FEMALE))
  WHERE YEAR = 12 AND AGEGRP BETWEEN 4 AND 18
),
census_rows AS (
  SELECT count(*) AS n_rows, count(TOT_POP) AS n_tot, sum(TOT_POP) AS tot_pop
  FROM county_population WHERE YEAR = 12 AND AGEGRP BETWEEN 4 AND 18
),
census_groups AS (
  -- A null cell anywhere makes the national sum null, as in the county sums.
  SELECT g.sex_race,
         (SELECT CASE WHEN count(c.population) = (SELECT n_rows FROM census_rows) THEN sum(c.population) END
          FROM census_long c WHERE c.sex_race = g.sex_race) AS population
  FROM groups g
),
census_shares AS (
  SELECT cg.sex_race,
         CAST(cg.population AS DOUBLE)
           / NULLIF(CAST(CASE WHEN r.n_tot = r.n_rows THEN r.tot_pop END AS DOUBLE), 0) AS census_share
  FROM census_groups cg CROSS JOIN census_rows r
),
months AS (
  SELECT DISTINCT case_month FROM eligible
),
counts AS (
  SELECT case_month, sex_race, count(*) AS n FROM eligible GROUP BY ALL
),
totals AS (
  SELECT case_month, count(*) AS total FROM eligible GROUP BY ALL
)
SELECT m.case_month, g.sex_race, g.graph_name,
       COALESCE(c.n, 0) AS observed_count,
       t.total AS observed_total,
       COALESCE(c.n, 0) / CAST(t.total AS DOUBLE) AS observed_share,
       s.census_share,
       COALESCE(c.n, 0) / CAST(t.total AS DOUBLE) - s.census_share AS gap
FROM months m
CROSS JOIN groups g
JOIN totals t ON t.case_month IS NOT DISTINCT FROM m.case_month
LEFT JOIN counts c ON c.case_month IS NOT DISTINCT FROM m.case_month AND c.sex_race = g.sex_race
JOIN census_shares s ON s.sex_race = g.sex_race
