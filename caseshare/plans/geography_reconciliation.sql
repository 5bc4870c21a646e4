-- Per reported state code: rows, rows without a county, with an unknown county, with an odd state spelling.
WITH counties AS (
  SELECT DISTINCT TRY_CAST(STATE AS INTEGER) * 1000 + TRY_CAST(COUNTY AS INTEGER) AS fips FROM county_population
)
SELECT c.state_fips_code, count(*) AS rows,
       count(*) FILTER (WHERE c.county_fips_code IS NULL) AS no_county,
       count(*) FILTER (WHERE c.county_fips_code IS NOT NULL
                          AND c.county_fips_code NOT IN (SELECT fips FROM counties WHERE fips IS NOT NULL)) AS unknown_county,
       count(*) FILTER (WHERE c.res_state IS NOT NULL
                          AND (s.state_abbr IS NULL OR c.res_state <> s.state_abbr)) AS odd_state
FROM case_reports c
LEFT JOIN state_codes s ON s.state_fips = c.state_fips_code
GROUP BY c.state_fips_code
