-- Census columns that look like ids (all distinct) or hold one value (non-double columns).
SELECT "column", CASE WHEN d = n THEN 'possible id' ELSE 'zero variance' END AS kind FROM (
SELECT 'record_id' AS "column", count(DISTINCT "record_id") AS d, count(*) AS n FROM census_records
UNION ALL
SELECT 'site_id' AS "column", count(DISTINCT "site_id") AS d, count(*) AS n FROM census_records
UNION ALL
SELECT 'collected_at' AS "column", count(DISTINCT "collected_at") AS d, count(*) AS n FROM census_records
UNION ALL
SELECT 'loaded_at' AS "column", count(DISTINCT "loaded_at") AS d, count(*) AS n FROM census_records
UNION ALL
SELECT 'age' AS "column", count(DISTINCT "age") AS d, count(*) AS n FROM census_records
UNION ALL
SELECT 'workclass' AS "column", count(DISTINCT "workclass") AS d, count(*) AS n FROM census_records
UNION ALL
SELECT 'fnlwgt' AS "column", count(DISTINCT "fnlwgt") AS d, count(*) AS n FROM census_records
UNION ALL
SELECT 'weight_copy' AS "column", count(DISTINCT "weight_copy") AS d, count(*) AS n FROM census_records
UNION ALL
SELECT 'education' AS "column", count(DISTINCT "education") AS d, count(*) AS n FROM census_records
UNION ALL
SELECT 'education_years' AS "column", count(DISTINCT "education_years") AS d, count(*) AS n FROM census_records
UNION ALL
SELECT 'marital_status' AS "column", count(DISTINCT "marital_status") AS d, count(*) AS n FROM census_records
UNION ALL
SELECT 'occupation' AS "column", count(DISTINCT "occupation") AS d, count(*) AS n FROM census_records
UNION ALL
SELECT 'relationship' AS "column", count(DISTINCT "relationship") AS d, count(*) AS n FROM census_records
UNION ALL
SELECT 'gender' AS "column", count(DISTINCT "gender") AS d, count(*) AS n FROM census_records
UNION ALL
SELECT 'capital_gain' AS "column", count(DISTINCT "capital_gain") AS d, count(*) AS n FROM census_records
UNION ALL
SELECT 'capital_loss' AS "column", count(DISTINCT "capital_loss") AS d, count(*) AS n FROM census_records
UNION ALL
SELECT 'native_country' AS "column", count(DISTINCT "native_country") AS d, count(*) AS n FROM census_records
UNION ALL
SELECT 'zip_code' AS "column", count(DISTINCT "zip_code") AS d, count(*) AS n FROM census_records
UNION ALL
SELECT 'survey_version' AS "column", count(DISTINCT "survey_version") AS d, count(*) AS n FROM census_records
UNION ALL
SELECT 'tax_bracket' AS "column", count(DISTINCT "tax_bracket") AS d, count(*) AS n FROM census_records
UNION ALL
SELECT 'remarks' AS "column", count(DISTINCT "remarks") AS d, count(*) AS n FROM census_records
UNION ALL
SELECT 'income' AS "column", count(DISTINCT "income") AS d, count(*) AS n FROM census_records
) t WHERE d = n OR d = 1
