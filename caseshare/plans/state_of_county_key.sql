-- Per distinct county key: the state by floor division and by rounding half to even.
SELECT county_fips_code,
       CAST(floor(county_fips_code / 1000) AS BIGINT) AS state,
       CAST(round_even(CAST(county_fips_code AS DECIMAL(20, 0)) / 1000, 0) AS BIGINT) AS state_as_written
FROM (SELECT DISTINCT county_fips_code FROM case_reports WHERE county_fips_code IS NOT NULL)
