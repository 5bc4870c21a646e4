-- Per reported state code: case rows that the comparisons leave out, by reason.
WITH judged AS (
  SELECT state_fips_code, county_fips_code, age_group, coalesce(sex IN ('Male', 'Female'), false) AS sexed,
         CASE race WHEN 'White' THEN 'WA' WHEN 'Black' THEN 'BA' WHEN 'American Indian/Alaska Native' THEN 'IA'
    WHEN 'Asian' THEN 'AA' WHEN 'Native Hawaiian/Other Pacific Islander' THEN 'NA' WHEN 'Multiple/Other' THEN 'TOM' END IS NOT NULL AS raced, coalesce(age_group <> '0 - 17 years', false) AS adult
  FROM case_reports
),
known AS (
  SELECT DISTINCT CAST(STATE AS INTEGER) * 1000 + CAST(COUNTY AS INTEGER) AS fips FROM county_population
),
unlike AS (
  SELECT state_fips_code, count(*) AS n FROM (SELECT DISTINCT * FROM case_reports) GROUP BY ALL
)
SELECT j.state_fips_code, count(*) AS rows, count(*) - any_value(u.n) AS repeated,
       CAST(count_if(NOT sexed) AS BIGINT) AS no_sex, CAST(count_if(NOT raced) AS BIGINT) AS no_race,
       count(*) - count(age_group) AS no_age, CAST(count_if(age_group = '0 - 17 years') AS BIGINT) AS minors,
       CAST(count_if(sexed AND raced AND adult) AS BIGINT) AS eligible,
       CAST(count_if(sexed AND raced AND adult AND fips IS NOT NULL) AS BIGINT) AS placed
FROM judged j LEFT JOIN known ON fips = county_fips_code
JOIN unlike u ON u.state_fips_code IS NOT DISTINCT FROM j.state_fips_code
GROUP BY j.state_fips_code
