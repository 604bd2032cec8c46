-- Rows per stored value of sex, race and state (NULL its own value).
SELECT 'sex' AS column_name, sex AS value, COUNT(*) AS rows FROM bene_2010 GROUP BY sex
UNION ALL
SELECT 'race', race, COUNT(*) FROM bene_2010 GROUP BY race
UNION ALL
SELECT 'state', state, COUNT(*) FROM bene_2010 GROUP BY state
