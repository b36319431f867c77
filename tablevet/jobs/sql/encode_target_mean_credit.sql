-- Smoothed target-mean encoding of credit string features (good = 1, bad = 0).
WITH l AS (SELECT *, CASE WHEN class = 'good' THEN 1.0 WHEN class = 'bad' THEN 0.0 END AS y FROM credit_applications WHERE class IS NOT NULL),
p AS (SELECT avg(y) AS prior FROM l),
g AS (
SELECT 'checking_status' AS "column", "checking_status" AS level, count(*)::BIGINT AS n, avg(y) AS level_mean FROM l GROUP BY 2
UNION ALL
SELECT 'credit_history' AS "column", "credit_history" AS level, count(*)::BIGINT AS n, avg(y) AS level_mean FROM l GROUP BY 2
UNION ALL
SELECT 'purpose' AS "column", "purpose" AS level, count(*)::BIGINT AS n, avg(y) AS level_mean FROM l GROUP BY 2
UNION ALL
SELECT 'savings_status' AS "column", "savings_status" AS level, count(*)::BIGINT AS n, avg(y) AS level_mean FROM l GROUP BY 2
UNION ALL
SELECT 'personal_status' AS "column", "personal_status" AS level, count(*)::BIGINT AS n, avg(y) AS level_mean FROM l GROUP BY 2
UNION ALL
SELECT 'housing' AS "column", "housing" AS level, count(*)::BIGINT AS n, avg(y) AS level_mean FROM l GROUP BY 2
UNION ALL
SELECT 'job' AS "column", "job" AS level, count(*)::BIGINT AS n, avg(y) AS level_mean FROM l GROUP BY 2
UNION ALL
SELECT 'own_telephone' AS "column", "own_telephone" AS level, count(*)::BIGINT AS n, avg(y) AS level_mean FROM l GROUP BY 2
UNION ALL
SELECT 'foreign_worker' AS "column", "foreign_worker" AS level, count(*)::BIGINT AS n, avg(y) AS level_mean FROM l GROUP BY 2
)
SELECT "column", level, n, level_mean, (1 / (1 + exp(-(n - 20) / 10))) * level_mean + (1 - 1 / (1 + exp(-(n - 20) / 10))) * prior AS encoded FROM g, p
