-- Nation, states and counties: each race's share of cases among women of childbearing age and of the women there.
WITH women AS (
  SELECT CAST(STATE AS INTEGER) * 1000 + CAST(COUNTY AS INTEGER) AS fips, TOT_FEMALE, replace(race, '_FEMALE', '') AS race_code, n
  FROM (SELECT * FROM county_population WHERE YEAR = 12 AND AGEGRP BETWEEN 4 AND 10)
  UNPIVOT INCLUDE NULLS (n FOR race IN (WA_FEMALE, BA_FEMALE, IA_FEMALE, AA_FEMALE, NA_FEMALE, TOM_FEMALE))
),
cases AS (
  SELECT county_fips_code AS fips, CASE race WHEN 'White' THEN 'WA' WHEN 'Black' THEN 'BA' WHEN 'American Indian/Alaska Native' THEN 'IA'
    WHEN 'Asian' THEN 'AA' WHEN 'Native Hawaiian/Other Pacific Islander' THEN 'NA' WHEN 'Multiple/Other' THEN 'TOM' END AS race_code
  FROM case_reports WHERE sex = 'Female' AND age_group = '18 to 49 years'
),
residents AS (
  SELECT level, code, race_code, CASE WHEN count(n) = count(*) THEN CAST(sum(n) AS BIGINT) END AS residents,
         CASE WHEN count(TOT_FEMALE) = count(*) THEN sum(TOT_FEMALE) END AS all_women
  FROM (SELECT 'county' AS level, fips AS code, * FROM women UNION ALL SELECT 'state', fips // 1000, * FROM women
        UNION ALL SELECT 'nation', 0, * FROM women) GROUP BY ALL
),
counts AS (
  SELECT level, code, race_code, count(*) AS n
  FROM (SELECT 'county' AS level, fips AS code, race_code FROM cases UNION ALL SELECT 'state', fips // 1000, race_code FROM cases
        UNION ALL SELECT 'nation', 0, race_code FROM cases) WHERE race_code IS NOT NULL GROUP BY ALL
),
shares AS (
  SELECT level, code, race_code, residents, coalesce(n, 0) AS cases,
         residents / nullif(all_women, 0) AS census_share,
         coalesce(n, 0) / nullif(sum(n) OVER (PARTITION BY level, code), 0) AS observed_share
  FROM residents LEFT JOIN counts USING (level, code, race_code)
)
SELECT *, observed_share - census_share AS gap FROM shares
