-- The depression-cohort lower median age on each yearly table, with that
-- year's own HMO threshold and January 1 of the year as the as-of date.
WITH years AS (
    SELECT 2008 AS year, * FROM bene_2008
    UNION ALL SELECT 2009, * FROM bene_2009
    UNION ALL SELECT 2010, * FROM bene_2010
),
threshold AS (
    SELECT year,
           (2 * SUM(hmo_coverage_months) + COUNT(hmo_coverage_months)) // (2 * COUNT(hmo_coverage_months)) AS t
    FROM years GROUP BY year
),
cohort AS (
    SELECT y.year,
           CAST(floor(datediff('day', y.dob, COALESCE(y.dod, make_date(y.year, 1, 1))) / 365.0) AS INTEGER) AS age
    FROM years y JOIN threshold th ON y.year = th.year
    WHERE y.depression AND y.hmo_coverage_months < th.t
),
ranked AS (
    SELECT year, age,
           row_number() OVER (PARTITION BY year ORDER BY age ASC NULLS LAST) AS pos,
           COUNT(*) OVER (PARTITION BY year) AS n
    FROM cohort
)
SELECT CAST(th.year AS INTEGER) AS year, MAX(CASE WHEN r.pos = (r.n + 1) // 2 THEN r.age END) AS median
FROM threshold th LEFT JOIN ranked r ON th.year = r.year
GROUP BY th.year
