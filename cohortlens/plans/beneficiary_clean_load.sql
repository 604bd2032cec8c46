-- Distinct rows of each year after cleaning the category text, without rows that
-- lack a valid lifespan.
WITH years AS (
    SELECT 2008 AS year, * FROM bene_2008
    UNION ALL SELECT 2009, * FROM bene_2009
    UNION ALL SELECT 2010, * FROM bene_2010
),
spelled AS (
    SELECT *, lower(regexp_replace(sex, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) AS clean_sex,
           lower(regexp_replace(race, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) AS clean_race,
           upper(regexp_replace(state, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) AS clean_state
    FROM years
)
SELECT DISTINCT bene_id, NULLIF(clean_sex, '') AS sex, NULLIF(clean_race, '') AS race, NULLIF(clean_state, '') AS state,
       dob, dod, part_a_coverage_months, hmo_coverage_months, inpatient_reimbursement, outpatient_beneficiary_responsibility, primary_payer_reimbursement,
       end_stage_renal_disease, alzheimers_related_senile, heart_failure, chronic_kidney, cancer, chronic_obstructive_pulmonary, depression, diabetes, ischemic_heart, osteoporosis, rheumatoid_osteo_arthritis, stroke_ischemic_attack, year
FROM spelled
WHERE dob IS NOT NULL AND (dod IS NULL OR dod >= dob)
