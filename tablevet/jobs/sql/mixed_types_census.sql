-- Shares of number-like and text cells per census string column, with examples.
SELECT "column", CASE WHEN nn > 0 THEN (nn - num) / nn END AS string_share, CASE WHEN nn > 0 THEN num / nn END AS number_share,
       coalesce(nn > 0 AND (nn - num) > 0 AND num > 0, false) AS is_mixed, coalesce(sx, []) AS string_examples, coalesce(nx, []) AS number_examples
FROM (
SELECT 'workclass' AS "column", count("workclass") AS nn,
       count_if(regexp_matches("workclass", '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS num,
       (SELECT list(v ORDER BY v) FROM (SELECT DISTINCT "workclass" AS v FROM census_records WHERE "workclass" IS NOT NULL AND NOT regexp_matches("workclass", '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') ORDER BY v LIMIT 3)) AS sx,
       (SELECT list(v ORDER BY v) FROM (SELECT DISTINCT "workclass" AS v FROM census_records WHERE regexp_matches("workclass", '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') ORDER BY v LIMIT 3)) AS nx
FROM census_records
UNION ALL
SELECT 'education' AS "column", count("education") AS nn,
       count_if(regexp_matches("education", '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS num,
       (SELECT list(v ORDER BY v) FROM (SELECT DISTINCT "education" AS v FROM census_records WHERE "education" IS NOT NULL AND NOT regexp_matches("education", '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') ORDER BY v LIMIT 3)) AS sx,
       (SELECT list(v ORDER BY v) FROM (SELECT DISTINCT "education" AS v FROM census_records WHERE regexp_matches("education", '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') ORDER BY v LIMIT 3)) AS nx
FROM census_records
UNION ALL
SELECT 'marital_status' AS "column", count("marital_status") AS nn,
       count_if(regexp_matches("marital_status", '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS num,
       (SELECT list(v ORDER BY v) FROM (SELECT DISTINCT "marital_status" AS v FROM census_records WHERE "marital_status" IS NOT NULL AND NOT regexp_matches("marital_status", '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') ORDER BY v LIMIT 3)) AS sx,
       (SELECT list(v ORDER BY v) FROM (SELECT DISTINCT "marital_status" AS v FROM census_records WHERE regexp_matches("marital_status", '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') ORDER BY v LIMIT 3)) AS nx
FROM census_records
UNION ALL
SELECT 'occupation' AS "column", count("occupation") AS nn,
       count_if(regexp_matches("occupation", '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS num,
       (SELECT list(v ORDER BY v) FROM (SELECT DISTINCT "occupation" AS v FROM census_records WHERE "occupation" IS NOT NULL AND NOT regexp_matches("occupation", '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') ORDER BY v LIMIT 3)) AS sx,
       (SELECT list(v ORDER BY v) FROM (SELECT DISTINCT "occupation" AS v FROM census_records WHERE regexp_matches("occupation", '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') ORDER BY v LIMIT 3)) AS nx
FROM census_records
UNION ALL
SELECT 'relationship' AS "column", count("relationship") AS nn,
       count_if(regexp_matches("relationship", '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS num,
       (SELECT list(v ORDER BY v) FROM (SELECT DISTINCT "relationship" AS v FROM census_records WHERE "relationship" IS NOT NULL AND NOT regexp_matches("relationship", '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') ORDER BY v LIMIT 3)) AS sx,
       (SELECT list(v ORDER BY v) FROM (SELECT DISTINCT "relationship" AS v FROM census_records WHERE regexp_matches("relationship", '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') ORDER BY v LIMIT 3)) AS nx
FROM census_records
UNION ALL
SELECT 'gender' AS "column", count("gender") AS nn,
       count_if(regexp_matches("gender", '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS num,
       (SELECT list(v ORDER BY v) FROM (SELECT DISTINCT "gender" AS v FROM census_records WHERE "gender" IS NOT NULL AND NOT regexp_matches("gender", '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') ORDER BY v LIMIT 3)) AS sx,
       (SELECT list(v ORDER BY v) FROM (SELECT DISTINCT "gender" AS v FROM census_records WHERE regexp_matches("gender", '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') ORDER BY v LIMIT 3)) AS nx
FROM census_records
UNION ALL
SELECT 'native_country' AS "column", count("native_country") AS nn,
       count_if(regexp_matches("native_country", '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS num,
       (SELECT list(v ORDER BY v) FROM (SELECT DISTINCT "native_country" AS v FROM census_records WHERE "native_country" IS NOT NULL AND NOT regexp_matches("native_country", '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') ORDER BY v LIMIT 3)) AS sx,
       (SELECT list(v ORDER BY v) FROM (SELECT DISTINCT "native_country" AS v FROM census_records WHERE regexp_matches("native_country", '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') ORDER BY v LIMIT 3)) AS nx
FROM census_records
UNION ALL
SELECT 'zip_code' AS "column", count("zip_code") AS nn,
       count_if(regexp_matches("zip_code", '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS num,
       (SELECT list(v ORDER BY v) FROM (SELECT DISTINCT "zip_code" AS v FROM census_records WHERE "zip_code" IS NOT NULL AND NOT regexp_matches("zip_code", '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') ORDER BY v LIMIT 3)) AS sx,
       (SELECT list(v ORDER BY v) FROM (SELECT DISTINCT "zip_code" AS v FROM census_records WHERE regexp_matches("zip_code", '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') ORDER BY v LIMIT 3)) AS nx
FROM census_records
UNION ALL
SELECT 'survey_version' AS "column", count("survey_version") AS nn,
       count_if(regexp_matches("survey_version", '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS num,
       (SELECT list(v ORDER BY v) FROM (SELECT DISTINCT "survey_version" AS v FROM census_records WHERE "survey_version" IS NOT NULL AND NOT regexp_matches("survey_version", '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') ORDER BY v LIMIT 3)) AS sx,
       (SELECT list(v ORDER BY v) FROM (SELECT DISTINCT "survey_version" AS v FROM census_records WHERE regexp_matches("survey_version", '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') ORDER BY v LIMIT 3)) AS nx
FROM census_records
UNION ALL
SELECT 'remarks' AS "column", count("remarks") AS nn,
       count_if(regexp_matches("remarks", '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS num,
       (SELECT list(v ORDER BY v) FROM (SELECT DISTINCT "remarks" AS v FROM census_records WHERE "remarks" IS NOT NULL AND NOT regexp_matches("remarks", '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') ORDER BY v LIMIT 3)) AS sx,
       (SELECT list(v ORDER BY v) FROM (SELECT DISTINCT "remarks" AS v FROM census_records WHERE regexp_matches("remarks", '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') ORDER BY v LIMIT 3)) AS nx
FROM census_records
UNION ALL
SELECT 'income' AS "column", count("income") AS nn,
       count_if(regexp_matches("income", '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')) AS num,
       (SELECT list(v ORDER BY v) FROM (SELECT DISTINCT "income" AS v FROM census_records WHERE "income" IS NOT NULL AND NOT regexp_matches("income", '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') ORDER BY v LIMIT 3)) AS sx,
       (SELECT list(v ORDER BY v) FROM (SELECT DISTINCT "income" AS v FROM census_records WHERE regexp_matches("income", '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') ORDER BY v LIMIT 3)) AS nx
FROM census_records
) t
