-- Among the deceased aged 60 to 69 at death, the percentage having heart
-- failure together with each other condition.
WITH band AS (
    SELECT row_number() OVER () AS rid, end_stage_renal_disease, alzheimers_related_senile, heart_failure, chronic_kidney, cancer, chronic_obstructive_pulmonary, depression, diabetes, ischemic_heart, osteoporosis, rheumatoid_osteo_arthritis, stroke_ischemic_attack
    FROM bene_2010
    WHERE dod IS NOT NULL
      AND floor(datediff('day', dob, dod) / 365.0) >= 60
      AND floor(datediff('day', dob, dod) / 365.0) < 70
),
melted AS (
    SELECT * FROM band
    UNPIVOT INCLUDE NULLS (flag FOR companion IN (end_stage_renal_disease, alzheimers_related_senile, heart_failure, chronic_kidney, cancer, chronic_obstructive_pulmonary, depression, diabetes, ischemic_heart, osteoporosis, rheumatoid_osteo_arthritis, stroke_ischemic_attack))
),
total AS (SELECT COUNT(*) AS deceased FROM band)
SELECT m.companion, t.deceased,
       COUNT(*) FILTER (WHERE m.flag AND b.heart_failure) AS "both",
       CAST(CASE WHEN t.deceased > 0 THEN
           (20000 * COUNT(*) FILTER (WHERE m.flag AND b.heart_failure) + t.deceased) // (2 * t.deceased) / 100.0
       END AS DOUBLE) AS percent
FROM melted m JOIN band b ON m.rid = b.rid, total t
WHERE m.companion <> 'heart_failure'
GROUP BY m.companion, t.deceased
