-- Every row with both arthritis and diabetes, all columns.
SELECT * FROM bene_2010 WHERE rheumatoid_osteo_arthritis AND diabetes
