-- Heart-failure comorbidity percentages among the deceased aged 60 to 69 at
-- death, on each yearly table.
WITH years AS (
    SELECT 2008 AS year, * FROM bene_2008
    UNION ALL SELECT 2009, * FROM bene_2009
    UNION ALL SELECT 2010, * FROM bene_2010
),
aged AS (
    SELECT *, CAST(floor(datediff('day', dob, dod) / 365.0) AS INTEGER) AS age
    FROM years WHERE dod IS NOT NULL
),
counts AS (
    SELECT y.year,
           COUNT(a.age) AS n,
           COUNT(a.age) FILTER (WHERE a.heart_failure AND a.ischemic_heart) AS ih,
           COUNT(a.age) FILTER (WHERE a.heart_failure AND a.diabetes) AS db,
           COUNT(a.age) FILTER (WHERE a.heart_failure AND a.stroke_ischemic_attack) AS st
    FROM (SELECT DISTINCT year FROM years) y
    LEFT JOIN aged a ON a.year = y.year AND a.age >= 60 AND a.age < 70
    GROUP BY y.year
)
SELECT CAST(year AS INTEGER) AS year,
       CAST(CASE WHEN n > 0 THEN (20000 * ih + n) // (2 * n) / 100.0 END AS DOUBLE) AS perc_hf_ih,
       CAST(CASE WHEN n > 0 THEN (20000 * db + n) // (2 * n) / 100.0 END AS DOUBLE) AS perc_hf_db,
       CAST(CASE WHEN n > 0 THEN (20000 * st + n) // (2 * n) / 100.0 END AS DOUBLE) AS perc_hf_stroke
FROM counts
