-- Lower median age of each condition cohort with HMO months below the
-- rounded whole-table mean.
WITH threshold AS (
    SELECT (2 * SUM(hmo_coverage_months) + COUNT(hmo_coverage_months)) // (2 * COUNT(hmo_coverage_months)) AS t
    FROM bene_2010
),
below AS (
    SELECT CAST(floor(datediff('day', dob, COALESCE(dod, DATE '2010-01-01')) / 365.0) AS INTEGER) AS age, end_stage_renal_disease, alzheimers_related_senile, heart_failure, chronic_kidney, cancer, chronic_obstructive_pulmonary, depression, diabetes, ischemic_heart, osteoporosis, rheumatoid_osteo_arthritis, stroke_ischemic_attack
    FROM bene_2010, threshold
    WHERE hmo_coverage_months < threshold.t
),
melted AS (
    SELECT * FROM below
    UNPIVOT INCLUDE NULLS (flag FOR condition IN (end_stage_renal_disease, alzheimers_related_senile, heart_failure, chronic_kidney, cancer, chronic_obstructive_pulmonary, depression, diabetes, ischemic_heart, osteoporosis, rheumatoid_osteo_arthritis, stroke_ischemic_attack))
),
names AS (
    SELECT unnest(['end_stage_renal_disease', 'alzheimers_related_senile', 'heart_failure', 'chronic_kidney', 'cancer', 'chronic_obstructive_pulmonary', 'depression', 'diabetes', 'ischemic_heart', 'osteoporosis', 'rheumatoid_osteo_arthritis', 'stroke_ischemic_attack']) AS condition
),
ranked AS (
    SELECT condition, age,
           row_number() OVER (PARTITION BY condition ORDER BY age ASC NULLS LAST) AS pos,
           COUNT(*) OVER (PARTITION BY condition) AS n
    FROM melted
    WHERE flag
)
SELECT nm.condition, COALESCE(MAX(r.n), 0) AS n,
       MAX(CASE WHEN r.pos = (r.n + 1) // 2 THEN r.age END) AS median
FROM names nm LEFT JOIN ranked r ON nm.condition = r.condition
GROUP BY nm.condition
