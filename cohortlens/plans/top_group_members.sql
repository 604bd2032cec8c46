-- Every row of the sex value with most rows having both arthritis and diabetes.
WITH counts AS (
    SELECT sex, COUNT(*) FILTER (WHERE rheumatoid_osteo_arthritis AND diabetes) AS n
    FROM bene_2010 GROUP BY sex
),
winner AS (SELECT sex FROM counts ORDER BY n DESC, sex ASC NULLS LAST LIMIT 1)
SELECT * FROM bene_2010 WHERE sex IN (SELECT sex FROM winner)
