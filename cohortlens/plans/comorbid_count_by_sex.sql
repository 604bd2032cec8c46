-- Per sex value: all rows and rows with both arthritis and diabetes.
SELECT sex, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE rheumatoid_osteo_arthritis AND diabetes) AS n_comorbid
FROM bene_2010
GROUP BY sex
