-- Cases and residents of nation, states and counties by sex, race and age, each also 'all'.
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
ages(age, first, last) AS (VALUES ('18 to 49 years', 4, 10), ('50 to 64 years', 11, 13), ('65+ years', 14, 18)),
banded AS (
  SELECT county_fips_code AS fips, sex, split_part(sex_race, '_', 1) AS race, age_group AS age
  FROM eligible WHERE age_group IN (SELECT age FROM ages)
),
counted AS (
  SELECT unnest(list_distinct([0, fips // 1000, fips])) AS area, sex, race, age FROM banded
),
cases AS (
  SELECT area, coalesce(c.sex, 'all') AS sex, coalesce(c.race, 'all') AS race, coalesce(c.age, 'all') AS age, count(*) AS cases
  FROM counted c GROUP BY area, CUBE (c.sex, c.race, c.age)
),
cells AS (
  SELECT CAST(STATE AS INT) AS state, CAST(COUNTY AS INT) AS county, ages.age, col, value
  FROM (FROM county_population UNPIVOT INCLUDE NULLS (value FOR col IN (
    TOT_POP, TOT_MALE, TOT_FEMALE, WA_MALE, WA_FEMALE, BA_MALE, BA_FEMALE, IA_MALE, IA_FEMALE, AA_MALE, AA_FEMALE,
    NA_MALE, NA_FEMALE, TOM_MALE, TOM_FEMALE))) p
  JOIN ages ON p.AGEGRP BETWEEN ages.first AND ages.last
  WHERE YEAR = 12
),
labelled AS (
  SELECT unnest([0, state, state * 1000 + county]) AS area, age, value,
         CASE WHEN col LIKE '%FEMALE' THEN 'Female' WHEN col LIKE '%MALE' THEN 'Male' ELSE 'all' END AS sex,
         CASE WHEN col LIKE 'TOT_%' THEN 'all' ELSE split_part(col, '_', 1) END AS race
  FROM cells
),
both_sexes AS (
  FROM labelled UNION ALL SELECT area, age, value, 'all', race FROM labelled WHERE race <> 'all'
),
residents AS (
  SELECT area, sex, race, coalesce(b.age, 'all') AS age, CASE WHEN count(value) = count(*) THEN sum(value) END AS residents
  FROM both_sexes b GROUP BY area, sex, race, CUBE (b.age)
)
SELECT CAST(area AS INT) AS area, sex, race, age, coalesce(cases, 0) AS cases, CAST(residents AS BIGINT) AS residents
FROM residents LEFT JOIN cases USING (area, sex, race, age)
