-- Unweighted mean over states of the osteoporosis share of inpatient spending.
WITH osteo AS (
    SELECT state, SUM(inpatient_reimbursement) AS osteo_inpt_reimb
    FROM bene_2010 WHERE osteoporosis GROUP BY state
),
total AS (
    SELECT state, SUM(inpatient_reimbursement) AS total_inpt_reimb FROM bene_2010 GROUP BY state
),
shares AS (
    SELECT CAST(o.osteo_inpt_reimb AS DOUBLE) / CAST(NULLIF(t.total_inpt_reimb, 0) AS DOUBLE) AS proportion
    FROM osteo o JOIN total t ON o.state = t.state
)
SELECT AVG(proportion) AS avg_osteo_proportion, COUNT(proportion) AS states FROM shares
