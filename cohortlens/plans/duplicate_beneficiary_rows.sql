-- Ids on two or more rows, with their number of distinct whole rows.
SELECT bene_id, COUNT(*) AS rows, COUNT(DISTINCT b) AS versions
FROM (SELECT bene_id, b FROM bene_2010 b)
GROUP BY bene_id
HAVING COUNT(*) > 1
