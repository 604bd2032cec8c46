-- Per state with an osteoporosis case: osteoporosis and total inpatient
-- spending and their ratio.
WITH osteo AS (
    SELECT state, SUM(inpatient_reimbursement) AS osteo_inpt_reimb
    FROM bene_2010 WHERE osteoporosis GROUP BY state
),
total AS (
    SELECT state, SUM(inpatient_reimbursement) AS total_inpt_reimb FROM bene_2010 GROUP BY state
)
SELECT o.state, o.osteo_inpt_reimb, t.total_inpt_reimb,
       CAST(o.osteo_inpt_reimb AS DOUBLE) / CAST(NULLIF(t.total_inpt_reimb, 0) AS DOUBLE) AS proportion
FROM osteo o JOIN total t ON o.state = t.state
