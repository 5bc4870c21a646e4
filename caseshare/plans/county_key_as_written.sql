-- Per census county: the county key beside the legacy key (state codes below 10 x 10000).
SELECT STATE, COUNTY,
       TRY_CAST(STATE AS INTEGER) * 1000 + TRY_CAST(COUNTY AS INTEGER) AS fips,
       CASE WHEN TRY_CAST(STATE AS INTEGER) < 10 THEN TRY_CAST(STATE AS INTEGER) * 10000
            ELSE TRY_CAST(STATE AS INTEGER) * 1000 END + TRY_CAST(COUNTY AS INTEGER) AS fips_as_written
FROM (SELECT DISTINCT STATE, COUNTY FROM county_population)
