-- Per county and group: cases against those expected, and their ratio drawn towards the state's.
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
sums AS (
  SELECT state, fips, sex_race, CASE WHEN count(residents) = count(*) THEN sum(residents) END AS residents,
         sum(TOT_POP) AS total
  FROM residents GROUP BY ALL
),
counties AS (
  SELECT *, (SELECT count(*) FROM eligible e WHERE e.county_fips_code = fips AND e.sex_race = sums.sex_race) AS cases,
         (SELECT count(*) FROM eligible e WHERE e.county_fips_code = fips) AS all_cases
  FROM sums
),
ratios AS (
  SELECT *, all_cases * residents / nullif(total, 0) AS expected, cases / nullif(expected, 0) AS ratio FROM counties
),
states AS (
  SELECT state, sex_race, count(*) AS k, sum(expected) AS e, sum(cases) / e AS m FROM ratios
  WHERE ratio IS NOT NULL GROUP BY ALL
),
spread AS (
  SELECT state, sex_race, m, greatest(0, sum(expected * (ratio - m) ** 2) / e - m * k / e) AS a
  FROM states JOIN ratios USING (state, sex_race) WHERE ratio IS NOT NULL GROUP BY state, sex_race, m, k, e
)
SELECT fips AS FIPS, sex_race, cases, expected, ratio,
       m + CASE WHEN a > 0 THEN a / (a + m / expected) ELSE 0 END * (ratio - m) AS steadied_ratio
FROM ratios LEFT JOIN spread USING (state, sex_race)
