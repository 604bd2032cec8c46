-- What the costliest 1, 5, 10, 20 and 50 percent of persons cost, by ranking all.
WITH persons AS (
    SELECT bene_id, MAX(inpatient_reimbursement) AS inpatient_reimbursement,
           MAX(outpatient_beneficiary_responsibility) AS outpatient_beneficiary_responsibility,
           MAX(primary_payer_reimbursement) AS primary_payer_reimbursement
    FROM bene_2010 GROUP BY bene_id
),
ranked AS (
    SELECT measure, amount, row_number() OVER (PARTITION BY measure ORDER BY amount DESC) AS place,
           COUNT(*) OVER (PARTITION BY measure) AS n, SUM(amount) OVER (PARTITION BY measure) AS total
    FROM persons UNPIVOT (amount FOR measure IN (inpatient_reimbursement, outpatient_beneficiary_responsibility, primary_payer_reimbursement))
),
top AS (SELECT CAST(unnest([1, 5, 10, 20, 50]) AS INTEGER) AS top_percent)
SELECT measure, top_percent, COUNT(*) AS persons, SUM(amount) AS amount, MIN(amount) AS lowest,
       CAST(SUM(amount) AS DOUBLE) / NULLIF(MAX(total), 0) AS share
FROM ranked JOIN top ON place <= (n * top_percent + 99) // 100
GROUP BY measure, top_percent
