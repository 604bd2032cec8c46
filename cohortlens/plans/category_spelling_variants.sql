-- Per category column and canonical value (leading and trailing white space,
-- Unicode spaces included, removed; state upper case, the others lower
-- case): distinct stored spellings and their rows.
WITH cells AS (
    SELECT 'sex' AS column_name, sex AS value FROM bene_2010
    UNION ALL SELECT 'race', race FROM bene_2010
    UNION ALL SELECT 'state', state FROM bene_2010
),
stripped AS (
    SELECT column_name, value,
           regexp_replace(value, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS bare
    FROM cells
)
SELECT column_name,
       CASE WHEN column_name = 'state' THEN upper(bare) ELSE lower(bare) END AS canonical,
       COUNT(DISTINCT value) + MAX(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS spellings,
       COUNT(*) AS rows
FROM stripped
GROUP BY 1, 2
