-- Per race in the diabetes cohort: mean outpatient amount owed and its gap
-- from the cohort-wide mean, both rounded half away from zero to cents.
WITH cohort AS (
    SELECT race, outpatient_beneficiary_responsibility AS amount
    FROM bene_2010
    WHERE diabetes = TRUE
),
baseline AS (
    SELECT CAST(SUM(amount) * 100 AS HUGEINT) AS s_all, COUNT(amount) AS c_all FROM cohort
),
groups AS (
    SELECT race, CAST(SUM(amount) * 100 AS HUGEINT) AS s, COUNT(amount) AS c
    FROM cohort
    GROUP BY race
),
exact AS (
    SELECT g.race,
           CASE WHEN g.c > 0 THEN
               (CASE WHEN g.s < 0 THEN -1 ELSE 1 END) * ((2 * abs(g.s) + g.c) // (2 * g.c)) / 100.0
           END AS avg_outpt,
           g.s * b.c_all - b.s_all * g.c AS gap_num,
           CAST(g.c AS HUGEINT) * b.c_all AS gap_den
    FROM groups g, baseline b
)
SELECT race,
       CAST(avg_outpt AS DOUBLE) AS avg_outpt,
       CAST(CASE WHEN gap_den > 0 THEN
           (CASE WHEN gap_num < 0 THEN -1 ELSE 1 END) * ((2 * abs(gap_num) + gap_den) // (2 * gap_den)) / 100.0
       END AS DOUBLE) AS deviation
FROM exact
ORDER BY avg_outpt DESC NULLS FIRST, race ASC NULLS LAST
