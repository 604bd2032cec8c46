-- Rows by number of true condition flags, with deaths and mean inpatient spending.
WITH counted AS (
    SELECT dod, inpatient_reimbursement,
           CAST(COALESCE(end_stage_renal_disease, FALSE) AS INTEGER) + CAST(COALESCE(alzheimers_related_senile, FALSE) AS INTEGER) + CAST(COALESCE(heart_failure, FALSE) AS INTEGER) + CAST(COALESCE(chronic_kidney, FALSE) AS INTEGER) + CAST(COALESCE(cancer, FALSE) AS INTEGER) + CAST(COALESCE(chronic_obstructive_pulmonary, FALSE) AS INTEGER) + CAST(COALESCE(depression, FALSE) AS INTEGER) + CAST(COALESCE(diabetes, FALSE) AS INTEGER) + CAST(COALESCE(ischemic_heart, FALSE) AS INTEGER) + CAST(COALESCE(osteoporosis, FALSE) AS INTEGER) + CAST(COALESCE(rheumatoid_osteo_arthritis, FALSE) AS INTEGER) + CAST(COALESCE(stroke_ischemic_attack, FALSE) AS INTEGER) + 0 AS conditions
    FROM bene_2010
)
SELECT CAST(conditions AS INTEGER) AS conditions,
       COUNT(*) AS rows,
       COUNT(dod) AS deceased,
       CAST(SUM(inpatient_reimbursement) AS DOUBLE) / NULLIF(COUNT(inpatient_reimbursement), 0) AS avg_inpatient
FROM counted
GROUP BY conditions
