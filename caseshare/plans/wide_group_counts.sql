-- Per county key seen among eligible cases, the 12 group counts as columns.
WITH eligible AS (
  SELECT state_fips_code, county_fips_code, res_state, release_ts,
         CASE race WHEN 'White' THEN 'WA' WHEN 'Black' THEN 'BA'
                   WHEN 'American Indian/Alaska Native' THEN 'IA' WHEN 'Asian' THEN 'AA'
                   WHEN 'Native Hawaiian/Other Pacific Islander' THEN 'NA'
                   WHEN 'Multiple/Other' THEN 'TOM' END || '_' || upper(sex) AS sex_race
  FROM case_reports
  WHERE sex IN ('Male', 'Female')
    AND race IN ('White', 'Black', 'American Indian/Alaska Native', 'Asian',
                 'Native Hawaiian/Other Pacific Islander', 'Multiple/Other')
    AND age_group IS NOT NULL AND age_group <> '0 - 17 years'
)
SELECT county_fips_code,
       count(*) FILTER (WHERE sex_race = 'WA_MALE') AS WA_MALE,
       count(*) FILTER (WHERE sex_race = 'WA_FEMALE') AS WA_FEMALE,
       count(*) FILTER (WHERE sex_race = 'BA_MALE') AS BA_MALE,
       count(*) FILTER (WHERE sex_race = 'BA_FEMALE') AS BA_FEMALE,
       count(*) FILTER (WHERE sex_race = 'IA_MALE') AS IA_MALE,
       count(*) FILTER (WHERE sex_race = 'IA_FEMALE') AS IA_FEMALE,
       count(*) FILTER (WHERE sex_race = 'AA_MALE') AS AA_MALE,
       count(*) FILTER (WHERE sex_race = 'AA_FEMALE') AS AA_FEMALE,
       count(*) FILTER (WHERE sex_race = 'NA_MALE') AS NA_MALE,
       count(*) FILTER (WHERE sex_race = 'NA_FEMALE') AS NA_FEMALE,
       count(*) FILTER (WHERE sex_race = 'TOM_MALE') AS TOM_MALE,
       count(*) FILTER (WHERE sex_race = 'TOM_FEMALE') AS TOM_FEMALE
FROM eligible
GROUP BY county_fips_code
