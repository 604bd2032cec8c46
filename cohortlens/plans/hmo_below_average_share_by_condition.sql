-- Per condition: members, those with HMO months below the rounded table
-- mean, and their percentage.
WITH threshold AS (
    SELECT (2 * SUM(hmo_coverage_months) + COUNT(hmo_coverage_months)) // (2 * COUNT(hmo_coverage_months)) AS t
    FROM bene_2010
),
melted AS (
    SELECT * FROM (SELECT hmo_coverage_months, end_stage_renal_disease, alzheimers_related_senile, heart_failure, chronic_kidney, cancer, chronic_obstructive_pulmonary, depression, diabetes, ischemic_heart, osteoporosis, rheumatoid_osteo_arthritis, stroke_ischemic_attack FROM bene_2010)
    UNPIVOT INCLUDE NULLS (flag FOR condition IN (end_stage_renal_disease, alzheimers_related_senile, heart_failure, chronic_kidney, cancer, chronic_obstructive_pulmonary, depression, diabetes, ischemic_heart, osteoporosis, rheumatoid_osteo_arthritis, stroke_ischemic_attack))
),
counts AS (
    SELECT m.condition,
           COUNT(*) FILTER (WHERE m.flag) AS members,
           COUNT(*) FILTER (WHERE m.flag AND m.hmo_coverage_months < th.t) AS below
    FROM melted m, threshold th
    GROUP BY m.condition
)
SELECT c.condition, CAST(th.t AS INTEGER) AS threshold, c.members, c.below,
       CAST(CASE WHEN c.members > 0 THEN (20000 * c.below + c.members) // (2 * c.members) / 100.0 END AS DOUBLE) AS percent
FROM counts c, threshold th
