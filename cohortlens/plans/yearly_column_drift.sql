-- Per column, how unlike the year before its values are distributed. Flags and
-- categories compare the shares of each value, all others cumulative shares.
WITH years AS (
    SELECT 2008 AS year, * FROM bene_2008
    UNION ALL SELECT 2009, * FROM bene_2009
    UNION ALL SELECT 2010, * FROM bene_2010
),
text_columns AS (
    SELECT year, sex, race, state, COLUMNS(lambda c: c IN (
        'end_stage_renal_disease', 'alzheimers_related_senile', 'heart_failure', 'chronic_kidney', 'cancer', 'chronic_obstructive_pulmonary',
        'depression', 'diabetes', 'ischemic_heart', 'osteoporosis', 'rheumatoid_osteo_arthritis', 'stroke_ischemic_attack'))::VARCHAR
    FROM years
),
number_columns AS (
    SELECT year, datediff('day', DATE '1900-01-01', dob)::DOUBLE AS dob, datediff('day', make_date(year, 1, 1), dod)::DOUBLE AS dod,
           part_a_coverage_months::DOUBLE AS part_a_coverage_months, hmo_coverage_months::DOUBLE AS hmo_coverage_months,
           inpatient_reimbursement::DOUBLE AS inpatient_reimbursement,
           outpatient_beneficiary_responsibility::DOUBLE AS outpatient_beneficiary_responsibility,
           primary_payer_reimbursement::DOUBLE AS primary_payer_reimbursement
    FROM years
),
texts AS (FROM text_columns UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (year))))),
numbers AS (FROM number_columns UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (year))))),
totals AS (
    SELECT year, column_name, COUNT(*) AS n, COUNT(v) AS known FROM texts GROUP BY ALL
    UNION ALL SELECT year, column_name, COUNT(*), COUNT(v) FROM numbers GROUP BY ALL
),
pairs AS (
    SELECT b.year, column_name, a.known AS known_a, b.known AS known_b, (b.n - b.known) / b.n - (a.n - a.known) / a.n AS null_change
    FROM totals a JOIN totals b USING (column_name) WHERE b.year = a.year + 1
),
text_gaps AS (
    SELECT p.year, column_name, SUM(abs(b / known_b - a / known_a)) / 2 AS distance
    FROM pairs p JOIN (
        SELECT p.year, column_name, v, COUNT(*) FILTER (t.year = p.year) AS b, COUNT(*) FILTER (t.year < p.year) AS a
        FROM pairs p JOIN texts t USING (column_name) WHERE t.year IN (p.year, p.year - 1) AND v IS NOT NULL GROUP BY ALL
    ) USING (year, column_name)
    GROUP BY ALL
),
number_gaps AS (
    SELECT year, column_name, MAX(abs(b / known_b - a / known_a)) AS distance
    FROM (
        SELECT p.year, column_name, known_a, known_b, COUNT(*) FILTER (t.year = p.year) OVER upto AS b, COUNT(*) FILTER (t.year < p.year) OVER upto AS a
        FROM pairs p JOIN numbers t USING (column_name) WHERE t.year IN (p.year, p.year - 1) AND v IS NOT NULL
        WINDOW upto AS (PARTITION BY p.year, column_name ORDER BY v RANGE UNBOUNDED PRECEDING)
    )
    GROUP BY ALL
)
SELECT CAST(year AS INTEGER) AS year, column_name, null_change, distance
FROM pairs LEFT JOIN (FROM text_gaps UNION ALL FROM number_gaps) USING (year, column_name)
