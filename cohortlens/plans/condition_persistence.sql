-- Per condition and year followed by another year: persons flagged in the
-- year, and of those how many are flagged again, no longer flagged, or
-- absent the next year.
WITH years AS (
    SELECT 2008 AS year, * FROM bene_2008
    UNION ALL SELECT 2009, * FROM bene_2009
    UNION ALL SELECT 2010, * FROM bene_2010
),
melted AS (
    SELECT * FROM (SELECT year, bene_id, end_stage_renal_disease, alzheimers_related_senile, heart_failure, chronic_kidney, cancer, chronic_obstructive_pulmonary, depression, diabetes, ischemic_heart, osteoporosis, rheumatoid_osteo_arthritis, stroke_ischemic_attack FROM years)
    UNPIVOT INCLUDE NULLS (flag FOR condition IN (end_stage_renal_disease, alzheimers_related_senile, heart_failure, chronic_kidney, cancer, chronic_obstructive_pulmonary, depression, diabetes, ischemic_heart, osteoporosis, rheumatoid_osteo_arthritis, stroke_ischemic_attack))
),
flagged AS (SELECT DISTINCT year, bene_id, condition FROM melted WHERE flag),
present AS (SELECT DISTINCT year, bene_id FROM years),
counts AS (
    SELECT f.year, f.condition,
           COUNT(*) AS persons,
           COUNT(*) FILTER (WHERE n.bene_id IS NOT NULL) AS persisted,
           COUNT(*) FILTER (WHERE n.bene_id IS NULL AND p.bene_id IS NOT NULL) AS cleared,
           COUNT(*) FILTER (WHERE p.bene_id IS NULL) AS absent
    FROM flagged f
    LEFT JOIN flagged n ON n.bene_id = f.bene_id AND n.year = f.year + 1 AND n.condition = f.condition
    LEFT JOIN present p ON p.bene_id = f.bene_id AND p.year = f.year + 1
    WHERE f.year + 1 IN (SELECT year FROM present)
    GROUP BY f.year, f.condition
)
SELECT CAST(year AS INTEGER) AS year, CAST(year + 1 AS INTEGER) AS next_year, condition,
       persons, persisted, cleared, absent,
       CAST((20000 * persisted + persons) // (2 * persons) / 100.0 AS DOUBLE) AS percent_persisted
FROM counts
