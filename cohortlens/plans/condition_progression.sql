-- Ordered pairs of conditions: onsets of the second within a year among persons
-- who have, and who lack, the first.
WITH years AS (
    SELECT 2008 AS year, * FROM bene_2008
    UNION ALL SELECT 2009, * FROM bene_2009
    UNION ALL SELECT 2010, * FROM bene_2010
),
states AS (
    SELECT bene_id, year, condition, bool_or(flag) AS has
    FROM (SELECT bene_id, year, end_stage_renal_disease, alzheimers_related_senile, heart_failure, chronic_kidney, cancer, chronic_obstructive_pulmonary, depression, diabetes, ischemic_heart, osteoporosis, rheumatoid_osteo_arthritis, stroke_ischemic_attack FROM years)
    UNPIVOT (flag FOR condition IN (end_stage_renal_disease, alzheimers_related_senile, heart_failure, chronic_kidney, cancer, chronic_obstructive_pulmonary, depression, diabetes, ischemic_heart, osteoporosis, rheumatoid_osteo_arthritis, stroke_ischemic_attack))
    GROUP BY bene_id, year, condition
),
at_risk AS (
    SELECT a.bene_id, a.year, a.condition AS next_condition, b.has AS onset
    FROM states a JOIN states b ON b.bene_id = a.bene_id AND b.condition = a.condition AND b.year = a.year + 1
    WHERE NOT a.has
),
counts AS (
    SELECT s.condition, r.next_condition,
           COUNT(*) FILTER (WHERE s.has) AS exposed, COUNT(*) FILTER (WHERE s.has AND onset) AS exposed_onsets,
           COUNT(*) FILTER (WHERE NOT s.has) AS unexposed, COUNT(*) FILTER (WHERE NOT s.has AND onset) AS unexposed_onsets
    FROM at_risk r JOIN states s ON s.bene_id = r.bene_id AND s.year = r.year AND s.condition <> r.next_condition
    GROUP BY s.condition, r.next_condition
),
every AS (
    SELECT a.condition, b.condition AS next_condition
    FROM (SELECT unnest(string_split('end_stage_renal_disease, alzheimers_related_senile, heart_failure, chronic_kidney, cancer, chronic_obstructive_pulmonary, depression, diabetes, ischemic_heart, osteoporosis, rheumatoid_osteo_arthritis, stroke_ischemic_attack', ', ')) AS condition) a
    JOIN (SELECT unnest(string_split('end_stage_renal_disease, alzheimers_related_senile, heart_failure, chronic_kidney, cancer, chronic_obstructive_pulmonary, depression, diabetes, ischemic_heart, osteoporosis, rheumatoid_osteo_arthritis, stroke_ischemic_attack', ', ')) AS condition) b ON a.condition <> b.condition
)
SELECT condition, next_condition, COALESCE(exposed, 0) AS exposed, COALESCE(exposed_onsets, 0) AS exposed_onsets,
       COALESCE(unexposed, 0) AS unexposed, COALESCE(unexposed_onsets, 0) AS unexposed_onsets,
       (exposed_onsets / NULLIF(exposed, 0)) / NULLIF(unexposed_onsets / NULLIF(unexposed, 0), 0) AS risk_ratio
FROM every LEFT JOIN counts USING (condition, next_condition)
