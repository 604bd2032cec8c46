-- Condition prevalence computed separately on each yearly table.
WITH years AS (
    SELECT 2008 AS year, * FROM bene_2008
    UNION ALL SELECT 2009, * FROM bene_2009
    UNION ALL SELECT 2010, * FROM bene_2010
),
melted AS (
    SELECT * FROM (SELECT year, end_stage_renal_disease, alzheimers_related_senile, heart_failure, chronic_kidney, cancer, chronic_obstructive_pulmonary, depression, diabetes, ischemic_heart, osteoporosis, rheumatoid_osteo_arthritis, stroke_ischemic_attack FROM years)
    UNPIVOT INCLUDE NULLS (flag FOR condition IN (end_stage_renal_disease, alzheimers_related_senile, heart_failure, chronic_kidney, cancer, chronic_obstructive_pulmonary, depression, diabetes, ischemic_heart, osteoporosis, rheumatoid_osteo_arthritis, stroke_ischemic_attack))
),
counts AS (
    SELECT year, condition,
           COUNT(*) AS rows,
           COUNT(*) FILTER (WHERE flag) AS cases,
           COUNT(*) FILTER (WHERE flag IS NULL) AS unknown
    FROM melted
    GROUP BY year, condition
)
SELECT CAST(year AS INTEGER) AS year, condition, rows, cases, unknown,
       CAST(CASE WHEN rows > 0 THEN (20000 * cases + rows) // (2 * rows) / 100.0 END AS DOUBLE) AS percent
FROM counts
