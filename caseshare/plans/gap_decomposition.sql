-- Per group: the national gap and its parts between counties and within them.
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
filled AS (
  SELECT CAST(STATE AS INT) * 1000 + CAST(COUNTY AS INT) AS fips, TOT_POP, s.sex, s.total,
         unnest(map_entries(s.cells), recursive := true), list_sum(map_values(s.cells)) AS known,
         len(list_filter(map_values(s.cells), lambda x: x IS NULL)) AS hidden
  FROM county_population, unnest([
    {'sex': 'MALE', 'total': TOT_MALE, 'cells': MAP {'WA': WA_MALE, 'BA': BA_MALE, 'IA': IA_MALE, 'AA': AA_MALE,
      'NA': NA_MALE, 'TOM': TOM_MALE}},
    {'sex': 'FEMALE', 'total': TOT_FEMALE, 'cells': MAP {'WA': WA_FEMALE, 'BA': BA_FEMALE, 'IA': IA_FEMALE,
      'AA': AA_FEMALE, 'NA': NA_FEMALE, 'TOM': TOM_FEMALE}}]) AS t(s)
  WHERE YEAR = 12 AND AGEGRP BETWEEN 4 AND 18
),
counties AS (
  SELECT fips, key || '_' || sex AS sex_race, sum(TOT_POP) AS total,
         sum(coalesce(value, filled.total - coalesce(known, 0))) AS residents, max(hidden) OVER (PARTITION BY fips) AS most_hidden
  FROM filled GROUP BY fips, key, sex, hidden
),
whole AS (
  SELECT fips, sex_race, sum(total) AS total, sum(residents) AS residents,
         (SELECT count(*) FROM eligible e WHERE e.county_fips_code = fips AND e.sex_race = counties.sex_race) AS cases,
         (SELECT count(*) FROM eligible e WHERE e.county_fips_code = fips) AS all_cases
  FROM counties WHERE most_hidden < 2 GROUP BY ALL
),
parts AS (
  SELECT sex_race, cases / all_cases AS o, residents / total AS s, all_cases / sum(all_cases) OVER (PARTITION BY sex_race) AS k,
         total / sum(total) OVER (PARTITION BY sex_race) AS r
  FROM whole WHERE all_cases > 0
)
SELECT sex_race, sum(k * o) AS observed_share, sum(r * s) AS census_share, sum(k * o) - sum(r * s) AS gap,
       sum((k - r) * s) AS between_counties, sum(k * (o - s)) AS within_counties
FROM parts GROUP BY sex_race
