-- Share of each state's rows carrying each condition flag.
WITH melted AS (
    SELECT * FROM (SELECT state, end_stage_renal_disease, alzheimers_related_senile, heart_failure, chronic_kidney, cancer, chronic_obstructive_pulmonary, depression, diabetes, ischemic_heart, osteoporosis, rheumatoid_osteo_arthritis, stroke_ischemic_attack FROM bene_2010)
    UNPIVOT INCLUDE NULLS (flag FOR condition IN (end_stage_renal_disease, alzheimers_related_senile, heart_failure, chronic_kidney, cancer, chronic_obstructive_pulmonary, depression, diabetes, ischemic_heart, osteoporosis, rheumatoid_osteo_arthritis, stroke_ischemic_attack))
),
counts AS (
    SELECT state, condition, COUNT(*) AS rows, COUNT(*) FILTER (WHERE flag) AS cases
    FROM melted
    GROUP BY state, condition
)
SELECT state, condition, rows, cases,
       CAST((20000 * cases + rows) // (2 * rows) / 100.0 AS DOUBLE) AS percent
FROM counts
