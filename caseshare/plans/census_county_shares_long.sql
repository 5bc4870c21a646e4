-- Per county and group: residents and their share of the county total.
WITH groups(sex_race, graph_name) AS (VALUES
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
)
SELECT FIPS, sex_race, population, population / NULLIF(TOT_POP, 0) AS census_share
FROM residents_long
