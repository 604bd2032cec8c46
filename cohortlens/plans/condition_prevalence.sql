-- Share of all rows carrying each condition flag; NULL flags are counted as unknown.
WITH melted AS (
    SELECT * FROM (SELECT end_stage_renal_disease, alzheimers_related_senile, heart_failure, chronic_kidney, cancer, chronic_obstructive_pulmonary, depression, diabetes, ischemic_heart, osteoporosis, rheumatoid_osteo_arthritis, stroke_ischemic_attack FROM bene_2010)
    UNPIVOT INCLUDE NULLS (flag FOR condition IN (end_stage_renal_disease, alzheimers_related_senile, heart_failure, chronic_kidney, cancer, chronic_obstructive_pulmonary, depression, diabetes, ischemic_heart, osteoporosis, rheumatoid_osteo_arthritis, stroke_ischemic_attack))
),
counts AS (
    SELECT condition,
           COUNT(*) AS rows,
           COUNT(*) FILTER (WHERE flag) AS cases,
           COUNT(*) FILTER (WHERE flag IS NULL) AS unknown
    FROM melted
    GROUP BY condition
)
SELECT condition, rows, cases, unknown,
       CAST(CASE WHEN rows > 0 THEN (20000 * cases + rows) // (2 * rows) / 100.0 END AS DOUBLE) AS percent
FROM counts
