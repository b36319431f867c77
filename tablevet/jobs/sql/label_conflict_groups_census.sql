WITH answers AS (
    SELECT * REPLACE (CASE WHEN isnan(hours_per_week) THEN NULL ELSE hours_per_week END AS hours_per_week)
    FROM census_records
    WHERE income IS NOT NULL
),
by_label AS (
    SELECT * EXCLUDE (record_id, loaded_at), count(*) AS n_rows, count(DISTINCT record_id) AS n_records,
           min(record_id) AS first_id
    FROM answers
    GROUP BY ALL
)
SELECT min(first_id) OVER same AS first_record_id, income, n_rows, n_records,
       CAST(sum(n_rows) OVER same AS BIGINT) AS group_rows, * EXCLUDE (income, n_rows, n_records, first_id)
FROM by_label
WINDOW same AS (PARTITION BY site_id, collected_at, age, workclass, fnlwgt, weight_copy, education, education_years,
                marital_status, occupation, relationship, gender, capital_gain, capital_loss, hours_per_week,
                native_country, zip_code, survey_version, tax_bracket, remarks)
QUALIFY count(*) OVER same > 1
