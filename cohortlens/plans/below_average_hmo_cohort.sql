-- Rows with HMO months below the rounded table mean, with that threshold.
WITH threshold AS (
    SELECT CAST((2 * SUM(hmo_coverage_months) + COUNT(hmo_coverage_months))
                // (2 * COUNT(hmo_coverage_months)) AS INTEGER) AS threshold
    FROM bene_2010
)
SELECT b.*, t.threshold
FROM bene_2010 b, threshold t
WHERE b.hmo_coverage_months < t.threshold
