-- Sets of conditions that at least one percent of persons have, counting each of
-- the 4,095 sets against all combinations of flags.
WITH persons AS (
    SELECT bene_id, CAST(COALESCE(bool_or(end_stage_renal_disease), FALSE) AS INTEGER) * 1 +
           CAST(COALESCE(bool_or(alzheimers_related_senile), FALSE) AS INTEGER) * 2 +
           CAST(COALESCE(bool_or(heart_failure), FALSE) AS INTEGER) * 4 +
           CAST(COALESCE(bool_or(chronic_kidney), FALSE) AS INTEGER) * 8 +
           CAST(COALESCE(bool_or(cancer), FALSE) AS INTEGER) * 16 +
           CAST(COALESCE(bool_or(chronic_obstructive_pulmonary), FALSE) AS INTEGER) * 32 +
           CAST(COALESCE(bool_or(depression), FALSE) AS INTEGER) * 64 +
           CAST(COALESCE(bool_or(diabetes), FALSE) AS INTEGER) * 128 +
           CAST(COALESCE(bool_or(ischemic_heart), FALSE) AS INTEGER) * 256 +
           CAST(COALESCE(bool_or(osteoporosis), FALSE) AS INTEGER) * 512 +
           CAST(COALESCE(bool_or(rheumatoid_osteo_arthritis), FALSE) AS INTEGER) * 1024 +
           CAST(COALESCE(bool_or(stroke_ischemic_attack), FALSE) AS INTEGER) * 2048 AS flags
    FROM bene_2010 GROUP BY bene_id
),
combinations AS (SELECT flags, COUNT(*) AS n FROM persons GROUP BY flags),
names AS (
    SELECT condition, 1 << CAST(row_number() OVER () - 1 AS INTEGER) AS bit
    FROM (SELECT unnest(string_split('end_stage_renal_disease, alzheimers_related_senile, heart_failure, chronic_kidney, cancer, chronic_obstructive_pulmonary, depression, diabetes, ischemic_heart, osteoporosis, rheumatoid_osteo_arthritis, stroke_ischemic_attack', ', ')) AS condition)
),
sets AS (
    SELECT s.part, SUM(n) AS persons
    FROM (SELECT CAST(unnest(range(1, 4096)) AS INTEGER) AS part) s JOIN combinations c ON c.flags & s.part = s.part
    GROUP BY s.part HAVING SUM(n) * 100 >= (SELECT COUNT(*) FROM persons)
),
whole AS (SELECT COUNT(*) AS n FROM persons)
SELECT string_agg(condition, ',' ORDER BY condition) AS conditions, CAST(COUNT(*) AS INTEGER) AS size,
       CAST(s.persons AS BIGINT) AS persons,
       CAST((20000 * CAST(s.persons AS BIGINT) + w.n) // (2 * w.n) / 100.0 AS DOUBLE) AS percent,
       CAST(s.persons AS DOUBLE) / w.n / product(CAST(o.persons AS DOUBLE) / w.n) AS lift
FROM sets s JOIN names ON s.part & bit <> 0 JOIN sets o ON o.part = bit CROSS JOIN whole w
GROUP BY s.part, s.persons, w.n
