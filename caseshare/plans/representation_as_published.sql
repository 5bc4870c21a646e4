-- Per month of release, area and group: the case share as known then, beside the census share.
WITH eligible AS (
  SELECT *, CASE race WHEN 'White' THEN 'WA' WHEN 'Black' THEN 'BA'
                      WHEN 'American Indian/Alaska Native' THEN 'IA' WHEN 'Asian' THEN 'AA'
                      WHEN 'Native Hawaiian/Other Pacific Islander' THEN 'NA'
                      WHEN 'Multiple/Other' THEN 'TOM' END || '_' || upper(sex) AS sex_race
  FROM case_reports
  WHERE sex IN ('Male', 'Female')
    AND race IN ('White', 'Black', 'American Indian/Alaska Native', 'Asian',
                 'Native Hawaiian/Other Pacific Islander', 'Multiple/Other')
    AND age_group IS NOT NULL AND age_group <> '0 - 17 years'
),
residents AS (
  SELECT CAST(STATE AS INT) AS state, CAST(STATE AS INT) * 1000 + CAST(COUNTY AS INT) AS fips, AGEGRP, TOT_POP,
         sex_race, residents
  FROM (FROM county_population UNPIVOT INCLUDE NULLS (residents FOR sex_race IN (
    WA_MALE, WA_FEMALE, BA_MALE, BA_FEMALE, IA_MALE, IA_FEMALE, AA_MALE, AA_FEMALE, NA_MALE, NA_FEMALE,
    TOM_MALE, TOM_FEMALE)))
  WHERE YEAR = 12 AND AGEGRP BETWEEN 4 AND 18
),
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(release_ts)), max(release_ts), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM case_reports
),
areas AS (
  SELECT 0 AS area, * FROM residents UNION ALL SELECT state, * FROM residents
),
census AS (
  SELECT area, sex_race, CASE WHEN count(residents) = count(*) THEN sum(residents) END AS residents,
         sum(TOT_POP) AS total FROM areas GROUP BY ALL
),
known AS (
  SELECT m.month, c.area, c.sex_race, c.residents, c.total,
         (SELECT count(*) FROM eligible e WHERE e.sex_race = c.sex_race AND e.release_ts < m.month + INTERVAL 1 MONTH
            AND (c.area = 0 OR e.county_fips_code // 1000 = c.area)) AS cases
  FROM months m CROSS JOIN census c
),
shares AS (
  SELECT *, cases / nullif(sum(cases) OVER (PARTITION BY month, area), 0) AS observed_share,
         residents / nullif(total, 0) AS census_share
  FROM known
)
SELECT strftime(month, '%Y-%m') AS as_of, area AS STATE, sex_race, cases, observed_share, census_share,
       observed_share - census_share AS gap
FROM shares
