-- Profile of each credit_applications column.
SELECT "column", data_type, pct_missing, pct_unique, min_value, max_value FROM (
SELECT 'application_id' AS "column", 'bigint' AS data_type, round_even(100.0 * count_if(("application_id" IS NULL)) / count(*), 2) AS pct_missing, floor(100.0 * count(DISTINCT "application_id") / count(*))::BIGINT AS pct_unique, min("application_id")::DOUBLE AS min_value, max("application_id")::DOUBLE AS max_value FROM credit_applications
UNION ALL
SELECT 'submitted_at' AS "column", 'timestamp_ntz' AS data_type, round_even(100.0 * count_if(("submitted_at" IS NULL)) / count(*), 2) AS pct_missing, floor(100.0 * count(DISTINCT "submitted_at") / count(*))::BIGINT AS pct_unique, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value FROM credit_applications
UNION ALL
SELECT 'checking_status' AS "column", 'string' AS data_type, round_even(100.0 * count_if(("checking_status" IS NULL)) / count(*), 2) AS pct_missing, floor(100.0 * count(DISTINCT "checking_status") / count(*))::BIGINT AS pct_unique, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value FROM credit_applications
UNION ALL
SELECT 'duration_months' AS "column", 'bigint' AS data_type, round_even(100.0 * count_if(("duration_months" IS NULL)) / count(*), 2) AS pct_missing, floor(100.0 * count(DISTINCT "duration_months") / count(*))::BIGINT AS pct_unique, min("duration_months")::DOUBLE AS min_value, max("duration_months")::DOUBLE AS max_value FROM credit_applications
UNION ALL
SELECT 'credit_history' AS "column", 'string' AS data_type, round_even(100.0 * count_if(("credit_history" IS NULL)) / count(*), 2) AS pct_missing, floor(100.0 * count(DISTINCT "credit_history") / count(*))::BIGINT AS pct_unique, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value FROM credit_applications
UNION ALL
SELECT 'purpose' AS "column", 'string' AS data_type, round_even(100.0 * count_if(("purpose" IS NULL)) / count(*), 2) AS pct_missing, floor(100.0 * count(DISTINCT "purpose") / count(*))::BIGINT AS pct_unique, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value FROM credit_applications
UNION ALL
SELECT 'credit_amount' AS "column", 'double' AS data_type, round_even(100.0 * count_if(("credit_amount" IS NULL OR isnan("credit_amount"))) / count(*), 2) AS pct_missing, NULL::BIGINT AS pct_unique, min("credit_amount")::DOUBLE AS min_value, max("credit_amount")::DOUBLE AS max_value FROM credit_applications
UNION ALL
SELECT 'savings_status' AS "column", 'string' AS data_type, round_even(100.0 * count_if(("savings_status" IS NULL)) / count(*), 2) AS pct_missing, floor(100.0 * count(DISTINCT "savings_status") / count(*))::BIGINT AS pct_unique, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value FROM credit_applications
UNION ALL
SELECT 'employment_years' AS "column", 'bigint' AS data_type, round_even(100.0 * count_if(("employment_years" IS NULL)) / count(*), 2) AS pct_missing, floor(100.0 * count(DISTINCT "employment_years") / count(*))::BIGINT AS pct_unique, min("employment_years")::DOUBLE AS min_value, max("employment_years")::DOUBLE AS max_value FROM credit_applications
UNION ALL
SELECT 'installment_rate' AS "column", 'bigint' AS data_type, round_even(100.0 * count_if(("installment_rate" IS NULL)) / count(*), 2) AS pct_missing, floor(100.0 * count(DISTINCT "installment_rate") / count(*))::BIGINT AS pct_unique, min("installment_rate")::DOUBLE AS min_value, max("installment_rate")::DOUBLE AS max_value FROM credit_applications
UNION ALL
SELECT 'personal_status' AS "column", 'string' AS data_type, round_even(100.0 * count_if(("personal_status" IS NULL)) / count(*), 2) AS pct_missing, floor(100.0 * count(DISTINCT "personal_status") / count(*))::BIGINT AS pct_unique, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value FROM credit_applications
UNION ALL
SELECT 'age' AS "column", 'bigint' AS data_type, round_even(100.0 * count_if(("age" IS NULL)) / count(*), 2) AS pct_missing, floor(100.0 * count(DISTINCT "age") / count(*))::BIGINT AS pct_unique, min("age")::DOUBLE AS min_value, max("age")::DOUBLE AS max_value FROM credit_applications
UNION ALL
SELECT 'housing' AS "column", 'string' AS data_type, round_even(100.0 * count_if(("housing" IS NULL)) / count(*), 2) AS pct_missing, floor(100.0 * count(DISTINCT "housing") / count(*))::BIGINT AS pct_unique, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value FROM credit_applications
UNION ALL
SELECT 'existing_credits' AS "column", 'bigint' AS data_type, round_even(100.0 * count_if(("existing_credits" IS NULL)) / count(*), 2) AS pct_missing, floor(100.0 * count(DISTINCT "existing_credits") / count(*))::BIGINT AS pct_unique, min("existing_credits")::DOUBLE AS min_value, max("existing_credits")::DOUBLE AS max_value FROM credit_applications
UNION ALL
SELECT 'job' AS "column", 'string' AS data_type, round_even(100.0 * count_if(("job" IS NULL)) / count(*), 2) AS pct_missing, floor(100.0 * count(DISTINCT "job") / count(*))::BIGINT AS pct_unique, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value FROM credit_applications
UNION ALL
SELECT 'dependents' AS "column", 'bigint' AS data_type, round_even(100.0 * count_if(("dependents" IS NULL)) / count(*), 2) AS pct_missing, floor(100.0 * count(DISTINCT "dependents") / count(*))::BIGINT AS pct_unique, min("dependents")::DOUBLE AS min_value, max("dependents")::DOUBLE AS max_value FROM credit_applications
UNION ALL
SELECT 'own_telephone' AS "column", 'string' AS data_type, round_even(100.0 * count_if(("own_telephone" IS NULL)) / count(*), 2) AS pct_missing, floor(100.0 * count(DISTINCT "own_telephone") / count(*))::BIGINT AS pct_unique, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value FROM credit_applications
UNION ALL
SELECT 'foreign_worker' AS "column", 'string' AS data_type, round_even(100.0 * count_if(("foreign_worker" IS NULL)) / count(*), 2) AS pct_missing, floor(100.0 * count(DISTINCT "foreign_worker") / count(*))::BIGINT AS pct_unique, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value FROM credit_applications
UNION ALL
SELECT 'class' AS "column", 'string' AS data_type, round_even(100.0 * count_if(("class" IS NULL)) / count(*), 2) AS pct_missing, floor(100.0 * count(DISTINCT "class") / count(*))::BIGINT AS pct_unique, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value FROM credit_applications
) t
