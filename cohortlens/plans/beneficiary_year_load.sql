-- Every row of the three yearly tables with its year.
SELECT *, 2008 AS year FROM bene_2008
UNION ALL SELECT *, 2009 FROM bene_2009
UNION ALL SELECT *, 2010 FROM bene_2010
