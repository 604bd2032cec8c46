-- Every row of the osteoporosis cohort, all columns.
SELECT * FROM bene_2010 WHERE osteoporosis
