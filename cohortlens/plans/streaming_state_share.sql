-- After the whole table has arrived, the streamed report equals the batch report.
-- States whose osteoporosis patients take a larger share of the state's
-- inpatient spending than the unweighted mean state share.
WITH osteo AS (
    SELECT state, SUM(inpatient_reimbursement) AS osteo_inpt_reimb
    FROM bene_2010
    WHERE osteoporosis = TRUE
    GROUP BY state
),
total AS (
    SELECT state, SUM(inpatient_reimbursement) AS total_inpt_reimb
    FROM bene_2010
    GROUP BY state
),
shares AS (
    SELECT o.state,
           CAST(o.osteo_inpt_reimb AS DOUBLE) / CAST(NULLIF(t.total_inpt_reimb, 0) AS DOUBLE) AS proportion
    FROM osteo o
    INNER JOIN total t ON o.state = t.state
),
threshold AS (
    SELECT AVG(proportion) AS avg_share FROM shares
)
SELECT s.state, s.proportion AS proportion_osteo_inpt_reimb
FROM shares s
INNER JOIN threshold t ON s.proportion > t.avg_share
ORDER BY proportion_osteo_inpt_reimb, state
