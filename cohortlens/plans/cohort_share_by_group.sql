-- States where the osteoporosis cohort's share of inpatient spending is
-- above the unweighted mean state share (the default parameters).
WITH cohort AS (
    SELECT state, SUM(inpatient_reimbursement) AS cohort_total
    FROM bene_2010 WHERE osteoporosis GROUP BY state
),
total AS (
    SELECT state, SUM(inpatient_reimbursement) AS total FROM bene_2010 GROUP BY state
),
shares AS (
    SELECT c.state AS group_value,
           CAST(c.cohort_total AS DOUBLE) / CAST(NULLIF(t.total, 0) AS DOUBLE) AS share
    FROM cohort c JOIN total t ON c.state = t.state
)
SELECT group_value, share
FROM shares
WHERE share > (SELECT AVG(share) FROM shares)
