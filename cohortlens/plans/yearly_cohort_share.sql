-- The above-average osteoporosis share report on each yearly table.
WITH years AS (
    SELECT 2008 AS year, * FROM bene_2008
    UNION ALL SELECT 2009, * FROM bene_2009
    UNION ALL SELECT 2010, * FROM bene_2010
),
cohort AS (
    SELECT year, state, SUM(inpatient_reimbursement) AS cohort_total
    FROM years WHERE osteoporosis GROUP BY year, state
),
total AS (
    SELECT year, state, SUM(inpatient_reimbursement) AS total FROM years GROUP BY year, state
),
shares AS (
    SELECT c.year, c.state,
           CAST(c.cohort_total AS DOUBLE) / CAST(NULLIF(t.total, 0) AS DOUBLE) AS share
    FROM cohort c JOIN total t ON c.year = t.year AND c.state = t.state
),
thresholds AS (SELECT year, AVG(share) AS threshold FROM shares GROUP BY year)
SELECT CAST(s.year AS INTEGER) AS year, s.state, s.share AS proportion_osteo_inpt_reimb
FROM shares s JOIN thresholds t ON s.year = t.year
WHERE s.share > t.threshold
