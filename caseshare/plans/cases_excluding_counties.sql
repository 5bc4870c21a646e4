-- Case rows outside the counties with rural-urban continuum code 9; rows without a county kept.
SELECT res_state, county_fips_code, age_group, sex, race
FROM case_reports
WHERE county_fips_code IS NULL
   OR county_fips_code NOT IN (SELECT fips FROM county_poverty WHERE rural_urban_continuum_code = 9 AND fips IS NOT NULL)
