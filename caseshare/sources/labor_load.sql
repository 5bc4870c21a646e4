-- Labor force and income by county, keyed fips, area names without the ', AB' suffix.
SELECT fips_code AS fips, state, regexp_replace(area_name, ', [A-Za-z]{2}$', '') AS area_name,
       civilian_labor_force_2019, employed_2019, unemployed_2019, unemployment_rate_2019,
       civilian_labor_force_2020, employed_2020, unemployed_2020, unemployment_rate_2020,
       median_household_income_2019, med_hh_income_pct_of_state_2019
FROM county_labor
