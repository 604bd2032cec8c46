-- Cost deviation by state of inpatient amounts in the diabetes cohort.
WITH cohort AS (
    SELECT state AS group_value, inpatient_reimbursement AS amount FROM bene_2010 WHERE diabetes
),
baseline AS (
    SELECT CAST(SUM(amount) * 100 AS HUGEINT) AS s_all, COUNT(amount) AS c_all FROM cohort
),
groups AS (
    SELECT group_value, CAST(SUM(amount) * 100 AS HUGEINT) AS s, COUNT(amount) AS c
    FROM cohort GROUP BY group_value
),
exact AS (
    SELECT g.group_value,
           CASE WHEN g.c > 0 THEN
               (CASE WHEN g.s < 0 THEN -1 ELSE 1 END) * ((2 * abs(g.s) + g.c) // (2 * g.c)) / 100.0
           END AS avg_value,
           g.s * b.c_all - b.s_all * g.c AS gap_num,
           CAST(g.c AS HUGEINT) * b.c_all AS gap_den
    FROM groups g, baseline b
)
SELECT group_value,
       CAST(avg_value AS DOUBLE) AS avg_value,
       CAST(CASE WHEN gap_den > 0 THEN
           (CASE WHEN gap_num < 0 THEN -1 ELSE 1 END) * ((2 * abs(gap_num) + gap_den) // (2 * gap_den)) / 100.0
       END AS DOUBLE) AS deviation
FROM exact
