-- Per state: rows, distinct persons, deaths, and the mean and lower median
-- (NULL amounts last) of each yearly amount.
WITH ranked AS (
    SELECT state,
           inpatient_reimbursement AS inp,
           outpatient_beneficiary_responsibility AS outp,
           primary_payer_reimbursement AS prim,
           row_number() OVER (PARTITION BY state ORDER BY inpatient_reimbursement ASC NULLS LAST) AS pos_inp,
           row_number() OVER (PARTITION BY state ORDER BY outpatient_beneficiary_responsibility ASC NULLS LAST) AS pos_outp,
           row_number() OVER (PARTITION BY state ORDER BY primary_payer_reimbursement ASC NULLS LAST) AS pos_prim,
           COUNT(*) OVER (PARTITION BY state) AS n
    FROM bene_2010
)
SELECT r.state,
       MAX(r.n) AS rows,
       (SELECT COUNT(DISTINCT b.bene_id) FROM bene_2010 b WHERE b.state IS NOT DISTINCT FROM r.state) AS persons,
       (SELECT COUNT(b.dod) FROM bene_2010 b WHERE b.state IS NOT DISTINCT FROM r.state) AS deceased,
       CAST(SUM(r.inp) AS DOUBLE) / NULLIF(COUNT(r.inp), 0) AS avg_inpatient,
       MAX(CASE WHEN r.pos_inp = (r.n + 1) // 2 THEN r.inp END) AS median_inpatient,
       CAST(SUM(r.outp) AS DOUBLE) / NULLIF(COUNT(r.outp), 0) AS avg_outpatient_resp,
       MAX(CASE WHEN r.pos_outp = (r.n + 1) // 2 THEN r.outp END) AS median_outpatient_resp,
       CAST(SUM(r.prim) AS DOUBLE) / NULLIF(COUNT(r.prim), 0) AS avg_primary_payer,
       MAX(CASE WHEN r.pos_prim = (r.n + 1) // 2 THEN r.prim END) AS median_primary_payer
FROM ranked r
GROUP BY r.state
