-- Per condition cohort: size, deaths and unrounded mean yearly amounts.
WITH melted AS (
    SELECT * FROM (
        SELECT dod, inpatient_reimbursement, outpatient_beneficiary_responsibility,
               primary_payer_reimbursement, end_stage_renal_disease, alzheimers_related_senile, heart_failure, chronic_kidney, cancer, chronic_obstructive_pulmonary, depression, diabetes, ischemic_heart, osteoporosis, rheumatoid_osteo_arthritis, stroke_ischemic_attack
        FROM bene_2010)
    UNPIVOT INCLUDE NULLS (flag FOR condition IN (end_stage_renal_disease, alzheimers_related_senile, heart_failure, chronic_kidney, cancer, chronic_obstructive_pulmonary, depression, diabetes, ischemic_heart, osteoporosis, rheumatoid_osteo_arthritis, stroke_ischemic_attack))
)
SELECT condition,
       COUNT(*) FILTER (WHERE flag) AS members,
       COUNT(*) FILTER (WHERE flag AND dod IS NOT NULL) AS deceased,
       CAST(SUM(inpatient_reimbursement) FILTER (WHERE flag) AS DOUBLE)
           / NULLIF(COUNT(inpatient_reimbursement) FILTER (WHERE flag), 0) AS avg_inpatient,
       CAST(SUM(outpatient_beneficiary_responsibility) FILTER (WHERE flag) AS DOUBLE)
           / NULLIF(COUNT(outpatient_beneficiary_responsibility) FILTER (WHERE flag), 0) AS avg_outpatient_resp,
       CAST(SUM(primary_payer_reimbursement) FILTER (WHERE flag) AS DOUBLE)
           / NULLIF(COUNT(primary_payer_reimbursement) FILTER (WHERE flag), 0) AS avg_primary_payer
FROM melted
GROUP BY condition
