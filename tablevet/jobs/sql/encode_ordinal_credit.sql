-- Ordinal codes by first appearance (ascending application_id) per string column.
WITH f AS (
SELECT 'checking_status' AS "column", "checking_status" AS value, min(application_id) AS first_id FROM credit_applications WHERE "checking_status" IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'credit_history' AS "column", "credit_history" AS value, min(application_id) AS first_id FROM credit_applications WHERE "credit_history" IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'purpose' AS "column", "purpose" AS value, min(application_id) AS first_id FROM credit_applications WHERE "purpose" IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'savings_status' AS "column", "savings_status" AS value, min(application_id) AS first_id FROM credit_applications WHERE "savings_status" IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'personal_status' AS "column", "personal_status" AS value, min(application_id) AS first_id FROM credit_applications WHERE "personal_status" IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'housing' AS "column", "housing" AS value, min(application_id) AS first_id FROM credit_applications WHERE "housing" IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'job' AS "column", "job" AS value, min(application_id) AS first_id FROM credit_applications WHERE "job" IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'own_telephone' AS "column", "own_telephone" AS value, min(application_id) AS first_id FROM credit_applications WHERE "own_telephone" IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'foreign_worker' AS "column", "foreign_worker" AS value, min(application_id) AS first_id FROM credit_applications WHERE "foreign_worker" IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'class' AS "column", "class" AS value, min(application_id) AS first_id FROM credit_applications WHERE "class" IS NOT NULL GROUP BY 2
)
SELECT "column", value, (row_number() OVER (PARTITION BY "column" ORDER BY first_id) - 1)::INTEGER AS code, first_id FROM f
