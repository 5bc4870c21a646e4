-- The 2015-19 attainment counts of each county; state totals (id a multiple of 1000) dropped.
SELECT id AS fips, state, area_name,
       TRY_CAST(replace(less_high_school_2015_19, ',', '') AS BIGINT) AS less_high_school,
       TRY_CAST(replace(high_school_2015_19, ',', '') AS BIGINT) AS high_school,
       TRY_CAST(replace(some_college_2015_19, ',', '') AS BIGINT) AS some_college,
       TRY_CAST(replace(bachelors_2015_19, ',', '') AS BIGINT) AS bachelors
FROM county_education
WHERE id % 1000 <> 0
