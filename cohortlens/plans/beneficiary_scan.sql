-- Every row of the 2010 table, as loaded.
SELECT * FROM bene_2010
