-- Potential missing values per screening column (numbers: nulls and zeros).
WITH t AS (
SELECT 'pregnancies' AS "column", 'null' AS token, count_if(("pregnancies" IS NULL)) AS n FROM screening_visits
UNION ALL
SELECT 'pregnancies' AS "column", 'zero' AS token, count_if(NOT ("pregnancies" IS NULL) AND "pregnancies" = 0) AS n FROM screening_visits
UNION ALL
SELECT 'glucose' AS "column", 'null' AS token, count_if(("glucose" IS NULL)) AS n FROM screening_visits
UNION ALL
SELECT 'glucose' AS "column", 'zero' AS token, count_if(NOT ("glucose" IS NULL) AND "glucose" = 0) AS n FROM screening_visits
UNION ALL
SELECT 'blood_pressure' AS "column", 'null' AS token, count_if(("blood_pressure" IS NULL)) AS n FROM screening_visits
UNION ALL
SELECT 'blood_pressure' AS "column", 'zero' AS token, count_if(NOT ("blood_pressure" IS NULL) AND "blood_pressure" = 0) AS n FROM screening_visits
UNION ALL
SELECT 'skin_thickness' AS "column", 'null' AS token, count_if(("skin_thickness" IS NULL)) AS n FROM screening_visits
UNION ALL
SELECT 'skin_thickness' AS "column", 'zero' AS token, count_if(NOT ("skin_thickness" IS NULL) AND "skin_thickness" = 0) AS n FROM screening_visits
UNION ALL
SELECT 'insulin' AS "column", 'null' AS token, count_if(("insulin" IS NULL)) AS n FROM screening_visits
UNION ALL
SELECT 'insulin' AS "column", 'zero' AS token, count_if(NOT ("insulin" IS NULL) AND "insulin" = 0) AS n FROM screening_visits
UNION ALL
SELECT 'bmi' AS "column", 'null' AS token, count_if(("bmi" IS NULL OR isnan("bmi"))) AS n FROM screening_visits
UNION ALL
SELECT 'bmi' AS "column", 'zero' AS token, count_if(NOT ("bmi" IS NULL OR isnan("bmi")) AND "bmi" = 0) AS n FROM screening_visits
UNION ALL
SELECT 'pedigree' AS "column", 'null' AS token, count_if(("pedigree" IS NULL OR isnan("pedigree"))) AS n FROM screening_visits
UNION ALL
SELECT 'pedigree' AS "column", 'zero' AS token, count_if(NOT ("pedigree" IS NULL OR isnan("pedigree")) AND "pedigree" = 0) AS n FROM screening_visits
UNION ALL
SELECT 'age' AS "column", 'null' AS token, count_if(("age" IS NULL)) AS n FROM screening_visits
UNION ALL
SELECT 'age' AS "column", 'zero' AS token, count_if(NOT ("age" IS NULL) AND "age" = 0) AS n FROM screening_visits
UNION ALL
SELECT 'outcome' AS "column", 'null' AS token, count_if(("outcome" IS NULL)) AS n FROM screening_visits
UNION ALL
SELECT 'outcome' AS "column", 'zero' AS token, count_if(NOT ("outcome" IS NULL) AND "outcome" = 0) AS n FROM screening_visits
), p AS (SELECT "column", token, n::BIGINT AS n, round_even(100.0 * n / (SELECT count(*) FROM screening_visits), 2) AS pct FROM t WHERE n > 0)
SELECT "column", token, n, pct, round_even(sum(pct) OVER (PARTITION BY "column"), 2) AS potential_total_pct FROM p
