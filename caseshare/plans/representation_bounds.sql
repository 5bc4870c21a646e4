-- Per census state and group: bounds of the share of adult cases under unknown sex and race, and the census share.
WITH cases AS (
  SELECT county_fips_code // 1000 AS STATE,
         CASE WHEN sex IN ('Male', 'Female') THEN upper(sex) WHEN coalesce(sex, 'Unknown') IN ('Missing', 'Unknown') THEN '?' END AS s,
         CASE WHEN coalesce(race, 'Unknown') IN ('Missing', 'Unknown') THEN '?' ELSE CASE race WHEN 'White' THEN 'WA' WHEN 'Black' THEN 'BA' WHEN 'American Indian/Alaska Native' THEN 'IA'
    WHEN 'Asian' THEN 'AA' WHEN 'Native Hawaiian/Other Pacific Islander' THEN 'NA' WHEN 'Multiple/Other' THEN 'TOM' END END AS r
  FROM case_reports WHERE age_group <> '0 - 17 years'
),
kinds AS (
  SELECT STATE, s, r, count(*) AS n FROM cases WHERE s IS NOT NULL AND r IS NOT NULL GROUP BY ALL
),
residents AS (
  SELECT CAST(STATE AS INTEGER) AS STATE, sex_race, CASE WHEN count(n) = count(*) THEN sum(n) END / nullif(sum(TOT_POP), 0) AS census_share
  FROM (SELECT * FROM county_population WHERE YEAR = 12 AND AGEGRP BETWEEN 4 AND 18)
  UNPIVOT INCLUDE NULLS (n FOR sex_race IN (WA_MALE, WA_FEMALE, BA_MALE, BA_FEMALE, IA_MALE, IA_FEMALE,
    AA_MALE, AA_FEMALE, NA_MALE, NA_FEMALE, TOM_MALE, TOM_FEMALE)) GROUP BY ALL
),
shares AS (
  SELECT p.STATE, p.sex_race, coalesce(sum(n) FILTER (WHERE p.sex_race = r || '_' || s), 0) / sum(n) AS lower,
         coalesce(sum(n) FILTER (WHERE (s = '?' OR split_part(p.sex_race, '_', 2) = s)
                                   AND (r = '?' OR split_part(p.sex_race, '_', 1) = r)), 0) / sum(n) AS upper,
         p.census_share
  FROM residents p LEFT JOIN kinds k ON k.STATE = p.STATE GROUP BY p.STATE, p.sex_race, p.census_share
)
SELECT *, CASE WHEN lower IS NULL OR census_share IS NULL THEN NULL WHEN lower > census_share THEN 'over'
               WHEN upper < census_share THEN 'under' ELSE 'open' END AS finding FROM shares
