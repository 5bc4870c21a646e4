-- Poverty estimates with rural-urban continuum and urban influence descriptions.
WITH rural AS (SELECT DISTINCT code, description FROM rurality_codes WHERE code_scheme = 'rural_urban_2013'),
influence AS (SELECT DISTINCT code, description FROM rurality_codes WHERE code_scheme = 'urban_influence_2013')
SELECT p.fips, p.state, p.area_name, p.rural_urban_continuum_code, p.urban_influence_code,
       p.est_poverty_ct, p.ci90_lb_poverty_ct, p.ci90_ub_poverty_ct, p.est_poverty_pct,
       r.description AS rural_urban_label, i.description AS urban_influence_label
FROM county_poverty p
LEFT JOIN rural r ON r.code = p.rural_urban_continuum_code
LEFT JOIN influence i ON i.code = p.urban_influence_code
