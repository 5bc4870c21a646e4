-- Per census state, case month and group: the state's share of eligible cases in that month
-- beside the group's share of the state's 2019 census population (ages 15 and over). A case's
-- state is its county key // 1000; cases without a county key or outside the census states are
-- left out. Each state has the months seen among its cases (null for cases without a month).
WITH eligible AS (
  SELECT case_month, county_fips_code,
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
periods AS (
  SELECT county_fips_code // 1000 AS geo, case_month, count(*) AS total
  FROM eligible WHERE county_fips_code IS NOT NULL GROUP BY ALL
),
counts AS (
  SELECT county_fips_code // 1000 AS geo, case_month, sex_race, count(*) AS n
  FROM eligible WHERE county_fips_code IS NOT NULL GROUP BY ALL
),
census_long AS (
  SELECT r.STATE, r.STNAME, g.sex_race, g.graph_name,
         CAST(CASE g.sex_race WHEN 'WA_MALE' THEN r.WA_MALE WHEN 'WA_FEMALE' THEN r.WA_FEMALE
                              WHEN 'BA_MALE' THEN r.BA_MALE WHEN 'BA_FEMALE' THEN r.BA_FEMALE
                              WHEN 'IA_MALE' THEN r.IA_MALE WHEN 'IA_FEMALE' THEN r.IA_FEMALE
                              WHEN 'AA_MALE' THEN r.AA_MALE WHEN 'AA_FEMALE' THEN r.AA_FEMALE
                              WHEN 'NA_MALE' THEN r.NA_MALE WHEN 'NA_FEMALE' THEN r.NA_FEMALE
                              WHEN 'TOM_MALE' THEN r.TOM_MALE WHEN 'TOM_FEMALE' THEN r.TOM_FEMALE END AS DOUBLE)
           / NULLIF(CAST(r.TOT_POP AS DOUBLE), 0) AS census_share
  FROM residents r CROSS JOIN groups g
)
SELECT c.STATE, c.STNAME, p.case_month, c.sex_race, c.graph_name,
       COALESCE(n.n, 0) AS observed_count, p.total AS observed_total,
       COALESCE(n.n, 0) / CAST(p.total AS DOUBLE) AS observed_share,
       c.census_share,
       COALESCE(n.n, 0) / CAST(p.total AS DOUBLE) - c.census_share AS gap
FROM census_long c
JOIN periods p ON p.geo = c.STATE
LEFT JOIN counts n ON n.geo = p.geo AND n.case_month IS NOT DISTINCT FROM p.case_month AND n.sex_race = c.sex_race
