-- The top-sex maximum primary-payer report on each yearly table.
WITH years AS (
    SELECT 2008 AS year, * FROM bene_2008
    UNION ALL SELECT 2009, * FROM bene_2009
    UNION ALL SELECT 2010, * FROM bene_2010
),
counts AS (
    SELECT year, sex,
           SUM(CASE WHEN rheumatoid_osteo_arthritis AND diabetes THEN 1 ELSE 0 END) AS n_comorbid
    FROM years GROUP BY year, sex
),
winner AS (
    SELECT year, sex FROM (
        SELECT year, sex,
               row_number() OVER (PARTITION BY year ORDER BY n_comorbid DESC, sex ASC NULLS LAST) AS r
        FROM counts
    ) WHERE r = 1
)
SELECT CAST(y.year AS INTEGER) AS year, y.sex, y.part_a_coverage_months,
       CAST(MAX(y.primary_payer_reimbursement) AS DOUBLE) AS max_primary_reimb
FROM years y JOIN winner w ON y.year = w.year AND y.sex = w.sex
GROUP BY y.year, y.sex, y.part_a_coverage_months
