-- Per case month and group: cases reported, and expected by the growth that earlier months showed.
WITH eligible AS (
  SELECT *, CASE race WHEN 'White' THEN 'WA' WHEN 'Black' THEN 'BA'
                      WHEN 'American Indian/Alaska Native' THEN 'IA' WHEN 'Asian' THEN 'AA'
                      WHEN 'Native Hawaiian/Other Pacific Islander' THEN 'NA'
                      WHEN 'Multiple/Other' THEN 'TOM' END || '_' || upper(sex) AS sex_race
  FROM case_reports
  WHERE sex IN ('Male', 'Female')
    AND race IN ('White', 'Black', 'American Indian/Alaska Native', 'Asian',
                 'Native Hawaiian/Other Pacific Islander', 'Multiple/Other')
    AND age_group IS NOT NULL AND age_group <> '0 - 17 years'
),
releases AS (
  SELECT min(year(release_ts) * 12 + month(release_ts)) AS f, max(year(release_ts) * 12 + month(release_ts)) AS t
  FROM case_reports
),
dated AS (
  SELECT case_month, sex_race, CAST(case_month[:4] AS INT) * 12 + CAST(case_month[6:] AS INT) AS m,
         greatest(year(release_ts) * 12 + month(release_ts) - m, 0) AS lag
  FROM eligible WHERE case_month IS NOT NULL
),
lags AS (
  SELECT unnest(range(0, t - f)) AS d, f, t FROM releases
),
groups AS (
  SELECT DISTINCT upper(race || '_' || sex) AS sex_race
  FROM (SELECT unnest(['WA', 'BA', 'IA', 'AA', 'NA', 'TOM']) AS race), (SELECT unnest(['Male', 'Female']) AS sex)
),
growth AS (
  SELECT g.sex_race, l.d,
         coalesce((SELECT count(*) FILTER (WHERE lag <= l.d + 1) / nullif(count(*) FILTER (WHERE lag <= l.d), 0)
                   FROM dated c WHERE c.sex_race = g.sex_race AND m BETWEEN f AND t - l.d - 1), 1) AS factor
  FROM lags l CROSS JOIN groups g
),
reports AS (
  SELECT case_month, m, g.sex_race, count(*) FILTER (WHERE dated.sex_race = g.sex_race) AS reported
  FROM dated CROSS JOIN groups g GROUP BY ALL
),
expectation AS (
  SELECT case_month, sex_race, reported,
         reported * coalesce((SELECT product(factor) FROM growth g, releases
                              WHERE g.sex_race = reports.sex_race AND d >= greatest(0, t - m)), 1) AS expected
  FROM reports
)
SELECT case_month, sex_race, reported, expected, reported / sum(reported) OVER (PARTITION BY case_month) AS reported_share,
       expected / sum(expected) OVER (PARTITION BY case_month) AS expected_share
FROM expectation
