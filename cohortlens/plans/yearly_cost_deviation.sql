-- The per-race diabetes cost deviation report on each yearly table.
WITH years AS (
    SELECT 2008 AS year, * FROM bene_2008
    UNION ALL SELECT 2009, * FROM bene_2009
    UNION ALL SELECT 2010, * FROM bene_2010
),
cohort AS (
    SELECT year, race, outpatient_beneficiary_responsibility AS amount FROM years WHERE diabetes
),
baseline AS (
    SELECT year, CAST(SUM(amount) * 100 AS HUGEINT) AS s_all, COUNT(amount) AS c_all
    FROM cohort GROUP BY year
),
groups AS (
    SELECT year, race, CAST(SUM(amount) * 100 AS HUGEINT) AS s, COUNT(amount) AS c
    FROM cohort GROUP BY year, race
),
exact AS (
    SELECT g.year, g.race,
           CASE WHEN g.c > 0 THEN
               (CASE WHEN g.s < 0 THEN -1 ELSE 1 END) * ((2 * abs(g.s) + g.c) // (2 * g.c)) / 100.0
           END AS avg_outpt,
           g.s * b.c_all - b.s_all * g.c AS gap_num,
           CAST(g.c AS HUGEINT) * b.c_all AS gap_den
    FROM groups g JOIN baseline b ON g.year = b.year
)
SELECT CAST(year AS INTEGER) AS year, race,
       CAST(avg_outpt AS DOUBLE) AS avg_outpt,
       CAST(CASE WHEN gap_den > 0 THEN
           (CASE WHEN gap_num < 0 THEN -1 ELSE 1 END) * ((2 * abs(gap_num) + gap_den) // (2 * gap_den)) / 100.0
       END AS DOUBLE) AS deviation
FROM exact
