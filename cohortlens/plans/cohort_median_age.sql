-- Lower median age (element ceil(n/2), NULL ages last) of the depression
-- cohort with HMO months below the rounded whole-table mean.
WITH threshold AS (
    SELECT CASE WHEN COUNT(hmo_coverage_months) > 0 THEN
               (2 * SUM(hmo_coverage_months) + COUNT(hmo_coverage_months)) // (2 * COUNT(hmo_coverage_months))
           END AS t
    FROM bene_2010
),
cohort AS (
    SELECT CAST(floor(datediff('day', dob, COALESCE(dod, DATE '2010-01-01')) / 365.0) AS INTEGER) AS age
    FROM bene_2010, threshold
    WHERE depression = TRUE AND hmo_coverage_months < threshold.t
),
ranked AS (
    SELECT age,
           row_number() OVER (ORDER BY age ASC NULLS LAST) AS pos,
           COUNT(*) OVER () AS n
    FROM cohort
)
SELECT (SELECT CAST(age AS INTEGER) FROM ranked WHERE pos = (n + 1) // 2) AS median
