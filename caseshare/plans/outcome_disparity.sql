-- Per outcome and group: known and actual outcomes of adult cases beside the number that ages alone would give.
WITH eligible AS (
  SELECT age_group, CASE race WHEN 'White' THEN 'WA' WHEN 'Black' THEN 'BA' WHEN 'American Indian/Alaska Native' THEN 'IA'
    WHEN 'Asian' THEN 'AA' WHEN 'Native Hawaiian/Other Pacific Islander' THEN 'NA' WHEN 'Multiple/Other' THEN 'TOM' END || '_' || upper(sex) AS sex_race, outcome, answer
  FROM (SELECT age_group, race, sex, hosp_yn AS hosp, icu_yn AS icu, death_yn AS death FROM case_reports)
  UNPIVOT (answer FOR outcome IN (hosp, icu, death))
  WHERE sex IN ('Male', 'Female') AND age_group <> '0 - 17 years' AND answer IN ('Yes', 'No')
),
risks AS (
  SELECT outcome, age_group, avg(CAST(answer = 'Yes' AS INTEGER)) AS risk
  FROM eligible WHERE sex_race IS NOT NULL GROUP BY ALL
),
found AS (
  SELECT outcome, sex_race, count(*) AS known, count_if(answer = 'Yes') AS yes, sum(risk) AS expected
  FROM eligible JOIN risks USING (outcome, age_group) GROUP BY ALL
),
every AS (
  SELECT outcome, race || '_' || sex AS sex_race
  FROM (VALUES ('hosp'), ('icu'), ('death')) o(outcome), (VALUES ('WA'), ('BA'), ('IA'), ('AA'), ('NA'), ('TOM')) r(race), (VALUES ('MALE'), ('FEMALE')) s(sex)
)
SELECT outcome, sex_race, coalesce(known, 0) AS known, CAST(coalesce(yes, 0) AS BIGINT) AS yes, yes / known AS risk,
       coalesce(expected, 0) AS expected, yes / nullif(expected, 0) AS ratio
FROM every LEFT JOIN found USING (outcome, sex_race)
