-- Rows with known sex and race and an age group other than minors.
SELECT res_state, county_fips_code, age_group, sex, race
FROM case_reports
WHERE sex IS NOT NULL AND sex NOT IN ('Missing', 'Unknown')
  AND race IS NOT NULL AND race NOT IN ('Missing', 'Unknown')
  AND age_group IS NOT NULL AND age_group <> '0 - 17 years'
