-- Education history with counts parsed from text with thousands separators.
SELECT id,
       state,
       area_name,
       rural_urban_2003,
       urban_influence_2003,
       rural_urban_2013,
       urban_influence_2013,
       TRY_CAST(replace(less_high_school_1970, ',', '') AS BIGINT) AS less_high_school_1970,
       TRY_CAST(replace(high_school_1970, ',', '') AS BIGINT) AS high_school_1970,
       TRY_CAST(replace(some_college_1970, ',', '') AS BIGINT) AS some_college_1970,
       TRY_CAST(replace(bachelors_1970, ',', '') AS BIGINT) AS bachelors_1970,
       pct_less_high_school_1970,
       pct_high_school_1970,
       pct_some_college_1970,
       pct_bachelors_1970,
       TRY_CAST(replace(less_high_school_1980, ',', '') AS BIGINT) AS less_high_school_1980,
       TRY_CAST(replace(high_school_1980, ',', '') AS BIGINT) AS high_school_1980,
       TRY_CAST(replace(some_college_1980, ',', '') AS BIGINT) AS some_college_1980,
       TRY_CAST(replace(bachelors_1980, ',', '') AS BIGINT) AS bachelors_1980,
       pct_less_high_school_1980,
       pct_high_school_1980,
       pct_some_college_1980,
       pct_bachelors_1980,
       TRY_CAST(replace(less_high_school_1990, ',', '') AS BIGINT) AS less_high_school_1990,
       TRY_CAST(replace(high_school_1990, ',', '') AS BIGINT) AS high_school_1990,
       TRY_CAST(replace(some_college_1990, ',', '') AS BIGINT) AS some_college_1990,
       TRY_CAST(replace(bachelors_1990, ',', '') AS BIGINT) AS bachelors_1990,
       pct_less_high_school_1990,
       pct_high_school_1990,
       pct_some_college_1990,
       pct_bachelors_1990,
       TRY_CAST(replace(less_high_school_2000, ',', '') AS BIGINT) AS less_high_school_2000,
       TRY_CAST(replace(high_school_2000, ',', '') AS BIGINT) AS high_school_2000,
       TRY_CAST(replace(some_college_2000, ',', '') AS BIGINT) AS some_college_2000,
       TRY_CAST(replace(bachelors_2000, ',', '') AS BIGINT) AS bachelors_2000,
       pct_less_high_school_2000,
       pct_high_school_2000,
       pct_some_college_2000,
       pct_bachelors_2000,
       TRY_CAST(replace(less_high_school_2015_19, ',', '') AS BIGINT) AS less_high_school_2015_19,
       TRY_CAST(replace(high_school_2015_19, ',', '') AS BIGINT) AS high_school_2015_19,
       TRY_CAST(replace(some_college_2015_19, ',', '') AS BIGINT) AS some_college_2015_19,
       TRY_CAST(replace(bachelors_2015_19, ',', '') AS BIGINT) AS bachelors_2015_19,
       pct_less_high_school_2015_19,
       pct_high_school_2015_19,
       pct_some_college_2015_19,
       pct_bachelors_2015_19
FROM county_education
