-- Known adult rows with the census race code; names outside the six give null.
SELECT res_state, county_fips_code, age_group, sex,
       CASE race WHEN 'White' THEN 'WA' WHEN 'Black' THEN 'BA'
            WHEN 'American Indian/Alaska Native' THEN 'IA' WHEN 'Asian' THEN 'AA'
            WHEN 'Native Hawaiian/Other Pacific Islander' THEN 'NA' WHEN 'Multiple/Other' THEN 'TOM' END AS race_code,
       CASE race WHEN 'White' THEN 'WA' WHEN 'Black' THEN 'BA'
            WHEN 'American Indian/Alaska Native' THEN 'IA' WHEN 'Asian' THEN 'AA'
            WHEN 'Native Hawaiian/Other Pacific Islander' THEN 'NA' WHEN 'Multiple/Other' THEN 'TOM' END || '_' || upper(sex) AS sex_race
FROM case_reports
WHERE sex IS NOT NULL AND sex NOT IN ('Missing', 'Unknown')
  AND race IS NOT NULL AND race NOT IN ('Missing', 'Unknown')
  AND age_group IS NOT NULL AND age_group <> '0 - 17 years'
