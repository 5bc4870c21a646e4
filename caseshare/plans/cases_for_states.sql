-- Case rows whose reported abbreviation is one of the three smallest state codes' (exact match).
SELECT res_state, county_fips_code, age_group, sex, race
FROM case_reports
WHERE res_state IN (SELECT state_abbr FROM state_codes ORDER BY state_fips LIMIT 3)
