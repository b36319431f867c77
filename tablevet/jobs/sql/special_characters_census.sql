-- Symbol-only cells per census string column: share of rows and top five values.
WITH s AS (
SELECT 'workclass' AS "column", "workclass" AS token FROM census_records WHERE "workclass" IS NOT NULL AND length("workclass") > 0 AND NOT regexp_matches("workclass", '[\p{L}\p{N}]')
UNION ALL
SELECT 'education' AS "column", "education" AS token FROM census_records WHERE "education" IS NOT NULL AND length("education") > 0 AND NOT regexp_matches("education", '[\p{L}\p{N}]')
UNION ALL
SELECT 'marital_status' AS "column", "marital_status" AS token FROM census_records WHERE "marital_status" IS NOT NULL AND length("marital_status") > 0 AND NOT regexp_matches("marital_status", '[\p{L}\p{N}]')
UNION ALL
SELECT 'occupation' AS "column", "occupation" AS token FROM census_records WHERE "occupation" IS NOT NULL AND length("occupation") > 0 AND NOT regexp_matches("occupation", '[\p{L}\p{N}]')
UNION ALL
SELECT 'relationship' AS "column", "relationship" AS token FROM census_records WHERE "relationship" IS NOT NULL AND length("relationship") > 0 AND NOT regexp_matches("relationship", '[\p{L}\p{N}]')
UNION ALL
SELECT 'gender' AS "column", "gender" AS token FROM census_records WHERE "gender" IS NOT NULL AND length("gender") > 0 AND NOT regexp_matches("gender", '[\p{L}\p{N}]')
UNION ALL
SELECT 'native_country' AS "column", "native_country" AS token FROM census_records WHERE "native_country" IS NOT NULL AND length("native_country") > 0 AND NOT regexp_matches("native_country", '[\p{L}\p{N}]')
UNION ALL
SELECT 'zip_code' AS "column", "zip_code" AS token FROM census_records WHERE "zip_code" IS NOT NULL AND length("zip_code") > 0 AND NOT regexp_matches("zip_code", '[\p{L}\p{N}]')
UNION ALL
SELECT 'survey_version' AS "column", "survey_version" AS token FROM census_records WHERE "survey_version" IS NOT NULL AND length("survey_version") > 0 AND NOT regexp_matches("survey_version", '[\p{L}\p{N}]')
UNION ALL
SELECT 'remarks' AS "column", "remarks" AS token FROM census_records WHERE "remarks" IS NOT NULL AND length("remarks") > 0 AND NOT regexp_matches("remarks", '[\p{L}\p{N}]')
UNION ALL
SELECT 'income' AS "column", "income" AS token FROM census_records WHERE "income" IS NOT NULL AND length("income") > 0 AND NOT regexp_matches("income", '[\p{L}\p{N}]')
), c AS (SELECT "column", token, count(*)::BIGINT AS n FROM s GROUP BY 1, 2),
t AS (SELECT "column", sum(n) AS total FROM c GROUP BY 1),
r AS (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY n DESC, token) AS rank FROM c)
SELECT r."column", round_even(100.0 * t.total / (SELECT count(*) FROM census_records), 2) AS pct_special, rank::INTEGER AS rank, token, n
FROM r JOIN t USING ("column") WHERE rank <= 5
