-- Mean amount of the rows with each condition beside the mean amount of rows
-- without it that have the same sex, age band and number of other conditions.
WITH banded AS (
    SELECT *, row_number() OVER () AS row_id, floor(datediff('day', dob, DATE '2010-01-01') / 3650) AS band
    FROM bene_2010
),
flags AS (
    SELECT row_id, sex, band, condition, flag,
           COUNT(*) FILTER (WHERE flag) OVER (PARTITION BY row_id) - CAST(flag AS INTEGER) AS others
    FROM (SELECT row_id, sex, band, end_stage_renal_disease, alzheimers_related_senile, heart_failure, chronic_kidney, cancer, chronic_obstructive_pulmonary, depression, diabetes, ischemic_heart, osteoporosis, rheumatoid_osteo_arthritis, stroke_ischemic_attack FROM banded)
    UNPIVOT (flag FOR condition IN (end_stage_renal_disease, alzheimers_related_senile, heart_failure, chronic_kidney, cancer, chronic_obstructive_pulmonary, depression, diabetes, ischemic_heart, osteoporosis, rheumatoid_osteo_arthritis, stroke_ischemic_attack))
),
amounts AS (
    SELECT row_id, measure, amount FROM (SELECT row_id, inpatient_reimbursement, outpatient_beneficiary_responsibility, primary_payer_reimbursement FROM banded)
    UNPIVOT (amount FOR measure IN (inpatient_reimbursement, outpatient_beneficiary_responsibility, primary_payer_reimbursement))
),
known AS (SELECT f.*, measure, amount FROM flags f JOIN amounts USING (row_id)),
without AS (
    SELECT condition, measure, sex, band, others, AVG(CAST(amount AS DOUBLE)) AS usual
    FROM known WHERE NOT flag GROUP BY ALL
),
members AS (
    SELECT k.condition, k.measure, k.amount, w.usual
    FROM known k LEFT JOIN without w
      ON w.condition = k.condition AND w.measure = k.measure AND w.others = k.others
     AND w.sex IS NOT DISTINCT FROM k.sex AND w.band IS NOT DISTINCT FROM k.band
    WHERE k.flag
),
every AS (
    SELECT unnest(string_split('end_stage_renal_disease, alzheimers_related_senile, heart_failure, chronic_kidney, cancer, chronic_obstructive_pulmonary, depression, diabetes, ischemic_heart, osteoporosis, rheumatoid_osteo_arthritis, stroke_ischemic_attack', ', ')) AS condition, measure
    FROM (SELECT unnest(string_split('inpatient_reimbursement, outpatient_beneficiary_responsibility, primary_payer_reimbursement', ', ')) AS measure)
)
SELECT condition, measure, COUNT(amount) AS members, COUNT(usual) AS matched,
       AVG(CAST(amount AS DOUBLE)) FILTER (WHERE usual IS NOT NULL) AS average, AVG(usual) AS expected,
       AVG(CAST(amount AS DOUBLE)) FILTER (WHERE usual IS NOT NULL) / NULLIF(AVG(usual), 0) AS ratio
FROM every LEFT JOIN members USING (condition, measure)
GROUP BY condition, measure
