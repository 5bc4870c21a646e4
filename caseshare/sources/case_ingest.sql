-- The typed case table: declared columns by name, empty text as null, one row per row.
SELECT NULLIF(case_month, '') AS case_month, NULLIF(res_state, '') AS res_state,
       CAST(state_fips_code AS INTEGER) AS state_fips_code, NULLIF(res_county, '') AS res_county,
       CAST(county_fips_code AS BIGINT) AS county_fips_code, NULLIF(age_group, '') AS age_group,
       NULLIF(sex, '') AS sex, NULLIF(race, '') AS race, release_ts
FROM case_reports
