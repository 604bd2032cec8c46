-- Mean yearly amounts of each condition cohort and of the same persons a year later.
WITH loads AS (
    SELECT 2008 AS year, * FROM bene_2008
    UNION ALL SELECT 2009, * FROM bene_2009
    UNION ALL SELECT 2010, * FROM bene_2010
),
flags AS (
    UNPIVOT (SELECT year, bene_id, COLUMNS('disease|senile|heart|kidney|cancer|pulmonary|depression|diabetes|osteo|stroke') FROM loads)
    ON * EXCLUDE (year, bene_id) INTO NAME condition VALUE flag
),
cohort AS (SELECT DISTINCT year, bene_id, condition FROM flags WHERE flag AND year < 2010),
amounts AS (
    UNPIVOT (SELECT year, bene_id, COLUMNS('reimbursement|responsibility') FROM loads)
    ON * EXCLUDE (year, bene_id) INTO NAME measure VALUE amount
),
known AS (SELECT year, bene_id, measure, max(amount) AS amount FROM amounts GROUP BY ALL),
changes AS (
    SELECT a.year, a.bene_id, a.measure, a.amount AS before, b.amount AS after
    FROM known a JOIN known b ON b.bene_id = a.bene_id AND b.measure = a.measure AND b.year = a.year + 1
),
sums AS (
    SELECT c.year, c.condition, d.measure, count(*) AS compared,
        CAST(sum(before) * 100 AS HUGEINT) AS before, CAST(sum(after) * 100 AS HUGEINT) AS after
    FROM cohort c JOIN changes d USING (year, bene_id) GROUP BY ALL
),
members AS (SELECT year, condition, count(*) AS members FROM cohort GROUP BY ALL)
SELECT y.year, k.condition, m.measure, coalesce(members, 0) AS members, coalesce(compared, 0) AS compared,
    (2 * before + compared) // (2 * compared) / 100.0 AS before,
    (2 * after + compared) // (2 * compared) / 100.0 AS after,
    sign(after - before) * ((2 * abs(after - before) + compared) // (2 * compared)) / 100.0 AS change
FROM (VALUES (2008), (2009)) y(year)
CROSS JOIN (SELECT DISTINCT condition FROM flags) k
CROSS JOIN (SELECT DISTINCT measure FROM amounts) m
LEFT JOIN members USING (year, condition)
LEFT JOIN sums USING (year, condition, measure)
ORDER BY ALL
