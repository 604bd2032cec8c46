-- The per-race cost deviation report for each of the twelve condition cohorts.
WITH melted AS (
    SELECT * FROM (SELECT race, outpatient_beneficiary_responsibility, end_stage_renal_disease, alzheimers_related_senile, heart_failure, chronic_kidney, cancer, chronic_obstructive_pulmonary, depression, diabetes, ischemic_heart, osteoporosis, rheumatoid_osteo_arthritis, stroke_ischemic_attack FROM bene_2010)
    UNPIVOT INCLUDE NULLS (flag FOR condition IN (end_stage_renal_disease, alzheimers_related_senile, heart_failure, chronic_kidney, cancer, chronic_obstructive_pulmonary, depression, diabetes, ischemic_heart, osteoporosis, rheumatoid_osteo_arthritis, stroke_ischemic_attack))
),
cohort AS (
    SELECT condition, race, outpatient_beneficiary_responsibility AS amount FROM melted WHERE flag
),
baseline AS (
    SELECT condition, CAST(SUM(amount) * 100 AS HUGEINT) AS s_all, COUNT(amount) AS c_all
    FROM cohort GROUP BY condition
),
groups AS (
    SELECT condition, race, CAST(SUM(amount) * 100 AS HUGEINT) AS s, COUNT(amount) AS c
    FROM cohort GROUP BY condition, race
),
exact AS (
    SELECT g.condition, g.race,
           CASE WHEN g.c > 0 THEN
               (CASE WHEN g.s < 0 THEN -1 ELSE 1 END) * ((2 * abs(g.s) + g.c) // (2 * g.c)) / 100.0
           END AS avg_outpt,
           g.s * b.c_all - b.s_all * g.c AS gap_num,
           CAST(g.c AS HUGEINT) * b.c_all AS gap_den
    FROM groups g JOIN baseline b ON g.condition = b.condition
)
SELECT condition, race,
       CAST(avg_outpt AS DOUBLE) AS avg_outpt,
       CAST(CASE WHEN gap_den > 0 THEN
           (CASE WHEN gap_num < 0 THEN -1 ELSE 1 END) * ((2 * abs(gap_num) + gap_den) // (2 * gap_den)) / 100.0
       END AS DOUBLE) AS deviation
FROM exact
