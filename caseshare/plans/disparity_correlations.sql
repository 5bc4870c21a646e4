-- Per covariate: counties with both values and the correlation of dissimilarity with it.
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
gaps AS (
  SELECT FIPS, max(observed_count_total) AS observed_total,
         sum(abs(observed_share - census_share)) / 2 AS dissimilarity
  FROM (SELECT *, sum(observed_count) OVER (PARTITION BY FIPS) AS observed_count_total FROM comparison)
  GROUP BY FIPS
),
edu AS (
  SELECT id, TRY_CAST(replace(bachelors_2015_19, ',', '') AS BIGINT) / NULLIF(TRY_CAST(replace(less_high_school_2015_19, ',', '') AS BIGINT) + TRY_CAST(replace(high_school_2015_19, ',', '') AS BIGINT) + TRY_CAST(replace(some_college_2015_19, ',', '') AS BIGINT) + TRY_CAST(replace(bachelors_2015_19, ',', '') AS BIGINT), 0) AS bachelors_share
  FROM county_education
),
profile AS (
  SELECT r.FIPS, r.CTYNAME, r.TOT_POP, g.observed_total, g.dissimilarity, p.est_poverty_pct,
         l.unemployment_rate_2020, l.median_household_income_2019, e.bachelors_share
  FROM residents r
  LEFT JOIN gaps g ON g.FIPS = r.FIPS
  LEFT JOIN county_poverty p ON p.fips = r.FIPS
  LEFT JOIN county_labor l ON l.fips_code = r.FIPS
  LEFT JOIN edu e ON e.id = r.FIPS
),
long AS (
  SELECT dissimilarity, 'est_poverty_pct' AS covariate, CAST(est_poverty_pct AS DOUBLE) AS value FROM profile
  UNION ALL SELECT dissimilarity, 'unemployment_rate_2020', CAST(unemployment_rate_2020 AS DOUBLE) FROM profile
  UNION ALL SELECT dissimilarity, 'median_household_income_2019', CAST(median_household_income_2019 AS DOUBLE) FROM profile
  UNION ALL SELECT dissimilarity, 'bachelors_share', CAST(bachelors_share AS DOUBLE) FROM profile
)
SELECT covariate,
       count(*) FILTER (WHERE dissimilarity IS NOT NULL AND value IS NOT NULL) AS counties,
       CASE WHEN count(*) FILTER (WHERE dissimilarity IS NOT NULL AND value IS NOT NULL) >= 2
            THEN corr(dissimilarity, value) FILTER (WHERE dissimilarity IS NOT NULL AND value IS NOT NULL) END AS correlation
FROM long
GROUP BY covariate
