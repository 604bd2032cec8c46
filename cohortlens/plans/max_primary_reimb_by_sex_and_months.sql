-- Largest primary-payer amount per sex value and Part A month count.
SELECT sex, part_a_coverage_months, MAX(primary_payer_reimbursement) AS max_primary_reimb
FROM bene_2010
GROUP BY sex, part_a_coverage_months
