-- Exact lower median of inpatient spending (NULL amounts last) per condition cohort.
WITH melted AS (
    SELECT * FROM (SELECT inpatient_reimbursement, end_stage_renal_disease, alzheimers_related_senile, heart_failure, chronic_kidney, cancer, chronic_obstructive_pulmonary, depression, diabetes, ischemic_heart, osteoporosis, rheumatoid_osteo_arthritis, stroke_ischemic_attack FROM bene_2010)
    UNPIVOT INCLUDE NULLS (flag FOR condition IN (end_stage_renal_disease, alzheimers_related_senile, heart_failure, chronic_kidney, cancer, chronic_obstructive_pulmonary, depression, diabetes, ischemic_heart, osteoporosis, rheumatoid_osteo_arthritis, stroke_ischemic_attack))
),
names AS (
    SELECT unnest(['end_stage_renal_disease', 'alzheimers_related_senile', 'heart_failure', 'chronic_kidney', 'cancer', 'chronic_obstructive_pulmonary', 'depression', 'diabetes', 'ischemic_heart', 'osteoporosis', 'rheumatoid_osteo_arthritis', 'stroke_ischemic_attack']) AS condition
),
ranked AS (
    SELECT condition, inpatient_reimbursement AS amount,
           row_number() OVER (PARTITION BY condition ORDER BY inpatient_reimbursement ASC NULLS LAST) AS pos,
           COUNT(*) OVER (PARTITION BY condition) AS n
    FROM melted
    WHERE flag
)
SELECT nm.condition, COALESCE(MAX(r.n), 0) AS n,
       MAX(CASE WHEN r.pos = (r.n + 1) // 2 THEN r.amount END) AS median_inpatient
FROM names nm LEFT JOIN ranked r ON nm.condition = r.condition
GROUP BY nm.condition
