-- After the whole table has arrived, the streamed report equals the batch report.
-- Largest primary-payer amount per Part A month count over everyone of the
-- sex with most rows having both arthritis and diabetes.
WITH counts AS (
    SELECT sex,
           SUM(CASE WHEN rheumatoid_osteo_arthritis AND diabetes THEN 1 ELSE 0 END) AS n_comorbid
    FROM bene_2010
    GROUP BY sex
),
winner AS (
    SELECT sex FROM counts ORDER BY n_comorbid DESC, sex ASC NULLS LAST LIMIT 1
)
SELECT part_a_coverage_months,
       CAST(MAX(primary_payer_reimbursement) AS DOUBLE) AS max_primary_reimb
FROM bene_2010
WHERE sex IN (SELECT sex FROM winner)
GROUP BY part_a_coverage_months
ORDER BY max_primary_reimb DESC NULLS FIRST, part_a_coverage_months ASC NULLS LAST
