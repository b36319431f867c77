-- Spellings sharing a base form within each categorical census string column.
WITH v AS (
SELECT 'workclass' AS "column", "workclass" AS value, count(*)::BIGINT AS n FROM census_records WHERE "workclass" IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'education' AS "column", "education" AS value, count(*)::BIGINT AS n FROM census_records WHERE "education" IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'marital_status' AS "column", "marital_status" AS value, count(*)::BIGINT AS n FROM census_records WHERE "marital_status" IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'occupation' AS "column", "occupation" AS value, count(*)::BIGINT AS n FROM census_records WHERE "occupation" IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'relationship' AS "column", "relationship" AS value, count(*)::BIGINT AS n FROM census_records WHERE "relationship" IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'gender' AS "column", "gender" AS value, count(*)::BIGINT AS n FROM census_records WHERE "gender" IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'native_country' AS "column", "native_country" AS value, count(*)::BIGINT AS n FROM census_records WHERE "native_country" IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'zip_code' AS "column", "zip_code" AS value, count(*)::BIGINT AS n FROM census_records WHERE "zip_code" IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'survey_version' AS "column", "survey_version" AS value, count(*)::BIGINT AS n FROM census_records WHERE "survey_version" IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'income' AS "column", "income" AS value, count(*)::BIGINT AS n FROM census_records WHERE "income" IS NOT NULL GROUP BY 2
), b AS (SELECT *, lower(regexp_replace(value, '[^\p{L}\p{N}]', '', 'g')) AS base_form FROM v WHERE length(lower(regexp_replace(value, '[^\p{L}\p{N}]', '', 'g'))) > 0)
SELECT "column", base_form, value, n, (10000 * n // nt + CASE WHEN 2 * (10000 * n % nt) > nt OR (2 * (10000 * n % nt) = nt AND (10000 * n // nt) % 2 = 1)
        THEN 1 ELSE 0 END) / 100.0 AS pct
FROM b, (SELECT count(*) AS nt FROM census_records)
WHERE ("column", base_form) IN (SELECT "column", base_form FROM b GROUP BY 1, 2 HAVING count(*) > 1)
