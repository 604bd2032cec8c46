-- Among all deceased rows, the percentage having each pair of conditions.
WITH dead AS (
    SELECT row_number() OVER () AS rid, end_stage_renal_disease, alzheimers_related_senile, heart_failure, chronic_kidney, cancer, chronic_obstructive_pulmonary, depression, diabetes, ischemic_heart, osteoporosis, rheumatoid_osteo_arthritis, stroke_ischemic_attack FROM bene_2010 WHERE dod IS NOT NULL
),
melted AS (
    SELECT * FROM dead
    UNPIVOT INCLUDE NULLS (flag FOR condition IN (end_stage_renal_disease, alzheimers_related_senile, heart_failure, chronic_kidney, cancer, chronic_obstructive_pulmonary, depression, diabetes, ischemic_heart, osteoporosis, rheumatoid_osteo_arthritis, stroke_ischemic_attack))
),
names AS (SELECT DISTINCT condition FROM melted),
pairs AS (
    SELECT a.condition AS condition_a, b.condition AS condition_b
    FROM names a JOIN names b ON a.condition < b.condition
),
hits AS (
    SELECT x.condition AS condition_a, y.condition AS condition_b, COUNT(*) AS both_true
    FROM melted x JOIN melted y ON x.rid = y.rid AND x.condition < y.condition
    WHERE x.flag AND y.flag
    GROUP BY 1, 2
),
total AS (SELECT COUNT(*) AS deceased FROM dead)
SELECT p.condition_a, p.condition_b, COALESCE(h.both_true, 0) AS "both", t.deceased,
       CAST(CASE WHEN t.deceased > 0 THEN (20000 * COALESCE(h.both_true, 0) + t.deceased) // (2 * t.deceased) / 100.0 END AS DOUBLE) AS percent
FROM pairs p
LEFT JOIN hits h ON p.condition_a = h.condition_a AND p.condition_b = h.condition_b
CROSS JOIN total t
