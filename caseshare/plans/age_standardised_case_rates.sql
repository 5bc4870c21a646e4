-- Per census state and group: adult cases per 100,000 residents, crude and age-standardised.
WITH census AS (
  SELECT CAST(STATE AS INTEGER) AS STATE, sex_race, n, TOT_POP,
         CASE WHEN AGEGRP <= 10 THEN '18 to 49 years' WHEN AGEGRP <= 13 THEN '50 to 64 years' ELSE '65+ years' END AS band
  FROM (SELECT * FROM county_population WHERE YEAR = 12 AND AGEGRP BETWEEN 4 AND 18)
  UNPIVOT INCLUDE NULLS (n FOR sex_race IN (WA_MALE, WA_FEMALE, BA_MALE, BA_FEMALE, IA_MALE, IA_FEMALE,
    AA_MALE, AA_FEMALE, NA_MALE, NA_FEMALE, TOM_MALE, TOM_FEMALE))
),
weights AS (
  SELECT band, sum(TOT_POP) / sum(sum(TOT_POP)) OVER () AS weight FROM census GROUP BY band
),
residents AS (
  SELECT STATE, sex_race, band, CASE WHEN count(n) = count(*) THEN sum(n) END AS residents
  FROM census GROUP BY ALL
),
counts AS (
  SELECT county_fips_code // 1000 AS STATE, age_group AS band, CASE race WHEN 'White' THEN 'WA' WHEN 'Black' THEN 'BA' WHEN 'American Indian/Alaska Native' THEN 'IA'
    WHEN 'Asian' THEN 'AA' WHEN 'Native Hawaiian/Other Pacific Islander' THEN 'NA' WHEN 'Multiple/Other' THEN 'TOM' END || '_' || upper(sex) AS sex_race, count(*) AS n
  FROM case_reports WHERE sex IN ('Male', 'Female') GROUP BY ALL
),
bands AS (
  SELECT STATE, sex_race, band, residents, weight, coalesce(n, 0) AS n
  FROM (SELECT DISTINCT STATE, sex_race FROM census) CROSS JOIN weights
  LEFT JOIN residents USING (STATE, sex_race, band) LEFT JOIN counts USING (STATE, sex_race, band)
),
totals AS (
  SELECT STATE, sex_race, CAST(sum(n) AS BIGINT) AS cases,
         (SELECT CASE WHEN count(c.n) = count(*) THEN CAST(sum(c.n) AS BIGINT) END FROM census c
          WHERE c.STATE = b.STATE AND c.sex_race = b.sex_race) AS residents,
         CASE WHEN count(nullif(residents, 0)) = 3 THEN sum(weight * n / nullif(residents, 0)) END AS weighted
  FROM bands b GROUP BY STATE, sex_race
)
SELECT STATE, sex_race, cases, residents,
       CASE WHEN sum(cases) OVER s > 0 THEN 100000.0::DOUBLE * cases / nullif(residents, 0) END AS crude_rate,
       CASE WHEN sum(cases) OVER s > 0 THEN 100000.0::DOUBLE * weighted END AS standardised_rate
FROM totals WINDOW s AS (PARTITION BY STATE)
