-- Unrounded mean outpatient amount owed per race over the whole table.
SELECT race,
       COUNT(outpatient_beneficiary_responsibility) AS amounts,
       CAST(SUM(outpatient_beneficiary_responsibility) AS DOUBLE)
           / NULLIF(COUNT(outpatient_beneficiary_responsibility), 0) AS avg_outpt
FROM bene_2010
GROUP BY race
