-- Known adult rows counted per county key, sex and race value.
SELECT county_fips_code, sex, race, count(*) AS n
FROM case_reports
WHERE sex IS NOT NULL AND sex NOT IN ('Missing', 'Unknown')
  AND race IS NOT NULL AND race NOT IN ('Missing', 'Unknown')
  AND age_group IS NOT NULL AND age_group <> '0 - 17 years'
GROUP BY county_fips_code, sex, race
