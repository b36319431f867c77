-- Distinct non-null values per census column.
SELECT "column", n_distinct, n_distinct = 1 AS is_single_value FROM (
SELECT 'record_id' AS "column", count(DISTINCT "record_id") FILTER (WHERE "record_id" IS NOT NULL)::BIGINT AS n_distinct FROM census_records
UNION ALL
SELECT 'site_id' AS "column", count(DISTINCT "site_id") FILTER (WHERE "site_id" IS NOT NULL)::BIGINT AS n_distinct FROM census_records
UNION ALL
SELECT 'collected_at' AS "column", count(DISTINCT "collected_at") FILTER (WHERE "collected_at" IS NOT NULL)::BIGINT AS n_distinct FROM census_records
UNION ALL
SELECT 'loaded_at' AS "column", count(DISTINCT "loaded_at") FILTER (WHERE "loaded_at" IS NOT NULL)::BIGINT AS n_distinct FROM census_records
UNION ALL
SELECT 'age' AS "column", count(DISTINCT "age") FILTER (WHERE "age" IS NOT NULL)::BIGINT AS n_distinct FROM census_records
UNION ALL
SELECT 'workclass' AS "column", count(DISTINCT "workclass") FILTER (WHERE "workclass" IS NOT NULL)::BIGINT AS n_distinct FROM census_records
UNION ALL
SELECT 'fnlwgt' AS "column", count(DISTINCT "fnlwgt") FILTER (WHERE "fnlwgt" IS NOT NULL)::BIGINT AS n_distinct FROM census_records
UNION ALL
SELECT 'weight_copy' AS "column", count(DISTINCT "weight_copy") FILTER (WHERE "weight_copy" IS NOT NULL)::BIGINT AS n_distinct FROM census_records
UNION ALL
SELECT 'education' AS "column", count(DISTINCT "education") FILTER (WHERE "education" IS NOT NULL)::BIGINT AS n_distinct FROM census_records
UNION ALL
SELECT 'education_years' AS "column", count(DISTINCT "education_years") FILTER (WHERE "education_years" IS NOT NULL)::BIGINT AS n_distinct FROM census_records
UNION ALL
SELECT 'marital_status' AS "column", count(DISTINCT "marital_status") FILTER (WHERE "marital_status" IS NOT NULL)::BIGINT AS n_distinct FROM census_records
UNION ALL
SELECT 'occupation' AS "column", count(DISTINCT "occupation") FILTER (WHERE "occupation" IS NOT NULL)::BIGINT AS n_distinct FROM census_records
UNION ALL
SELECT 'relationship' AS "column", count(DISTINCT "relationship") FILTER (WHERE "relationship" IS NOT NULL)::BIGINT AS n_distinct FROM census_records
UNION ALL
SELECT 'gender' AS "column", count(DISTINCT "gender") FILTER (WHERE "gender" IS NOT NULL)::BIGINT AS n_distinct FROM census_records
UNION ALL
SELECT 'capital_gain' AS "column", count(DISTINCT "capital_gain") FILTER (WHERE "capital_gain" IS NOT NULL)::BIGINT AS n_distinct FROM census_records
UNION ALL
SELECT 'capital_loss' AS "column", count(DISTINCT "capital_loss") FILTER (WHERE "capital_loss" IS NOT NULL)::BIGINT AS n_distinct FROM census_records
UNION ALL
SELECT 'hours_per_week' AS "column", count(DISTINCT "hours_per_week") FILTER (WHERE "hours_per_week" IS NOT NULL AND NOT isnan("hours_per_week"))::BIGINT AS n_distinct FROM census_records
UNION ALL
SELECT 'native_country' AS "column", count(DISTINCT "native_country") FILTER (WHERE "native_country" IS NOT NULL)::BIGINT AS n_distinct FROM census_records
UNION ALL
SELECT 'zip_code' AS "column", count(DISTINCT "zip_code") FILTER (WHERE "zip_code" IS NOT NULL)::BIGINT AS n_distinct FROM census_records
UNION ALL
SELECT 'survey_version' AS "column", count(DISTINCT "survey_version") FILTER (WHERE "survey_version" IS NOT NULL)::BIGINT AS n_distinct FROM census_records
UNION ALL
SELECT 'tax_bracket' AS "column", count(DISTINCT "tax_bracket") FILTER (WHERE "tax_bracket" IS NOT NULL)::BIGINT AS n_distinct FROM census_records
UNION ALL
SELECT 'remarks' AS "column", count(DISTINCT "remarks") FILTER (WHERE "remarks" IS NOT NULL)::BIGINT AS n_distinct FROM census_records
UNION ALL
SELECT 'income' AS "column", count(DISTINCT "income") FILTER (WHERE "income" IS NOT NULL)::BIGINT AS n_distinct FROM census_records
) t
