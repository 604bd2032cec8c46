-- Rows, NULLs and distinct non-NULL values of every column.
SELECT 'bene_id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(bene_id) AS nulls, COUNT(DISTINCT bene_id) AS distinct_values FROM bene_2010
UNION ALL
SELECT 'sex' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(sex) AS nulls, COUNT(DISTINCT sex) AS distinct_values FROM bene_2010
UNION ALL
SELECT 'race' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(race) AS nulls, COUNT(DISTINCT race) AS distinct_values FROM bene_2010
UNION ALL
SELECT 'state' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(state) AS nulls, COUNT(DISTINCT state) AS distinct_values FROM bene_2010
UNION ALL
SELECT 'dob' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(dob) AS nulls, COUNT(DISTINCT dob) AS distinct_values FROM bene_2010
UNION ALL
SELECT 'dod' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(dod) AS nulls, COUNT(DISTINCT dod) AS distinct_values FROM bene_2010
UNION ALL
SELECT 'part_a_coverage_months' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(part_a_coverage_months) AS nulls, COUNT(DISTINCT part_a_coverage_months) AS distinct_values FROM bene_2010
UNION ALL
SELECT 'hmo_coverage_months' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(hmo_coverage_months) AS nulls, COUNT(DISTINCT hmo_coverage_months) AS distinct_values FROM bene_2010
UNION ALL
SELECT 'inpatient_reimbursement' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(inpatient_reimbursement) AS nulls, COUNT(DISTINCT inpatient_reimbursement) AS distinct_values FROM bene_2010
UNION ALL
SELECT 'outpatient_beneficiary_responsibility' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(outpatient_beneficiary_responsibility) AS nulls, COUNT(DISTINCT outpatient_beneficiary_responsibility) AS distinct_values FROM bene_2010
UNION ALL
SELECT 'primary_payer_reimbursement' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(primary_payer_reimbursement) AS nulls, COUNT(DISTINCT primary_payer_reimbursement) AS distinct_values FROM bene_2010
UNION ALL
SELECT 'end_stage_renal_disease' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(end_stage_renal_disease) AS nulls, COUNT(DISTINCT end_stage_renal_disease) AS distinct_values FROM bene_2010
UNION ALL
SELECT 'alzheimers_related_senile' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(alzheimers_related_senile) AS nulls, COUNT(DISTINCT alzheimers_related_senile) AS distinct_values FROM bene_2010
UNION ALL
SELECT 'heart_failure' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(heart_failure) AS nulls, COUNT(DISTINCT heart_failure) AS distinct_values FROM bene_2010
UNION ALL
SELECT 'chronic_kidney' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(chronic_kidney) AS nulls, COUNT(DISTINCT chronic_kidney) AS distinct_values FROM bene_2010
UNION ALL
SELECT 'cancer' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(cancer) AS nulls, COUNT(DISTINCT cancer) AS distinct_values FROM bene_2010
UNION ALL
SELECT 'chronic_obstructive_pulmonary' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(chronic_obstructive_pulmonary) AS nulls, COUNT(DISTINCT chronic_obstructive_pulmonary) AS distinct_values FROM bene_2010
UNION ALL
SELECT 'depression' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(depression) AS nulls, COUNT(DISTINCT depression) AS distinct_values FROM bene_2010
UNION ALL
SELECT 'diabetes' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(diabetes) AS nulls, COUNT(DISTINCT diabetes) AS distinct_values FROM bene_2010
UNION ALL
SELECT 'ischemic_heart' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(ischemic_heart) AS nulls, COUNT(DISTINCT ischemic_heart) AS distinct_values FROM bene_2010
UNION ALL
SELECT 'osteoporosis' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(osteoporosis) AS nulls, COUNT(DISTINCT osteoporosis) AS distinct_values FROM bene_2010
UNION ALL
SELECT 'rheumatoid_osteo_arthritis' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(rheumatoid_osteo_arthritis) AS nulls, COUNT(DISTINCT rheumatoid_osteo_arthritis) AS distinct_values FROM bene_2010
UNION ALL
SELECT 'stroke_ischemic_attack' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(stroke_ischemic_attack) AS nulls, COUNT(DISTINCT stroke_ischemic_attack) AS distinct_values FROM bene_2010
