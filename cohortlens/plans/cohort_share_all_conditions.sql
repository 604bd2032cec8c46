-- For every condition and state with a case: the cohort's share of the
-- state's inpatient spending, the condition's mean share and whether the
-- share is above it.
WITH melted AS (
    SELECT * FROM (SELECT state, inpatient_reimbursement, end_stage_renal_disease, alzheimers_related_senile, heart_failure, chronic_kidney, cancer, chronic_obstructive_pulmonary, depression, diabetes, ischemic_heart, osteoporosis, rheumatoid_osteo_arthritis, stroke_ischemic_attack FROM bene_2010 WHERE state IS NOT NULL)
    UNPIVOT INCLUDE NULLS (flag FOR condition IN (end_stage_renal_disease, alzheimers_related_senile, heart_failure, chronic_kidney, cancer, chronic_obstructive_pulmonary, depression, diabetes, ischemic_heart, osteoporosis, rheumatoid_osteo_arthritis, stroke_ischemic_attack))
),
cohort AS (
    SELECT condition, state, SUM(inpatient_reimbursement) AS cohort_total
    FROM melted WHERE flag GROUP BY condition, state
),
total AS (
    SELECT state, SUM(inpatient_reimbursement) AS total FROM bene_2010 GROUP BY state
),
shares AS (
    SELECT c.condition, c.state,
           CAST(c.cohort_total AS DOUBLE) / CAST(NULLIF(t.total, 0) AS DOUBLE) AS share
    FROM cohort c JOIN total t ON c.state = t.state
),
thresholds AS (
    SELECT condition, AVG(share) AS threshold FROM shares GROUP BY condition
)
SELECT s.condition, s.state, s.share, t.threshold,
       COALESCE(s.share > t.threshold, FALSE) AS above_average
FROM shares s JOIN thresholds t ON s.condition = t.condition
