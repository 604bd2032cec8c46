-- Death percentages per state, crude and weighted by the whole table's rows in
-- each stratum of sex and ten-year age band.
WITH cleaned AS (
    SELECT NULLIF(upper(regexp_replace(state, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')), '') AS state,
           COALESCE(NULLIF(lower(regexp_replace(sex, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')), ''), 'none') AS sex,
           COALESCE(floor(floor(datediff('day', dob, DATE '2010-01-01') / 365) / 10), -1000) AS band, dod
    FROM bene_2010
),
whole AS (SELECT sex, band, COUNT(*) AS weight FROM cleaned GROUP BY sex, band),
strata AS (
    SELECT state, sex, band, COUNT(*) AS n, COUNT(dod) AS deaths FROM cleaned GROUP BY state, sex, band
)
SELECT state, CAST(SUM(n) AS BIGINT) AS rows, CAST(SUM(deaths) AS BIGINT) AS deaths, 100 * SUM(deaths) / SUM(n) AS crude,
       SUM(100 * deaths / n * weight) / SUM(weight) AS adjusted,
       100 * SUM(weight) / (SELECT COUNT(*) FROM cleaned) AS covered
FROM strata JOIN whole USING (sex, band)
GROUP BY state
