-- Edits that cannot be applied, with the first reason that applies.
WITH cols(dataset, column_name, col_type) AS (VALUES
  ('census_records', 'record_id', 'bigint'),
  ('census_records', 'site_id', 'bigint'),
  ('census_records', 'collected_at', 'timestamp_ntz'),
  ('census_records', 'loaded_at', 'timestamp_ntz'),
  ('census_records', 'age', 'bigint'),
  ('census_records', 'workclass', 'string'),
  ('census_records', 'fnlwgt', 'bigint'),
  ('census_records', 'weight_copy', 'bigint'),
  ('census_records', 'education', 'string'),
  ('census_records', 'education_years', 'bigint'),
  ('census_records', 'marital_status', 'string'),
  ('census_records', 'occupation', 'string'),
  ('census_records', 'relationship', 'string'),
  ('census_records', 'gender', 'string'),
  ('census_records', 'capital_gain', 'bigint'),
  ('census_records', 'capital_loss', 'bigint'),
  ('census_records', 'hours_per_week', 'double'),
  ('census_records', 'native_country', 'string'),
  ('census_records', 'zip_code', 'string'),
  ('census_records', 'survey_version', 'string'),
  ('census_records', 'tax_bracket', 'bigint'),
  ('census_records', 'remarks', 'string'),
  ('census_records', 'income', 'string'),
  ('credit_applications', 'application_id', 'bigint'),
  ('credit_applications', 'submitted_at', 'timestamp_ntz'),
  ('credit_applications', 'checking_status', 'string'),
  ('credit_applications', 'duration_months', 'bigint'),
  ('credit_applications', 'credit_history', 'string'),
  ('credit_applications', 'purpose', 'string'),
  ('credit_applications', 'credit_amount', 'double'),
  ('credit_applications', 'savings_status', 'string'),
  ('credit_applications', 'employment_years', 'bigint'),
  ('credit_applications', 'installment_rate', 'bigint'),
  ('credit_applications', 'personal_status', 'string'),
  ('credit_applications', 'age', 'bigint'),
  ('credit_applications', 'housing', 'string'),
  ('credit_applications', 'existing_credits', 'bigint'),
  ('credit_applications', 'job', 'string'),
  ('credit_applications', 'dependents', 'bigint'),
  ('credit_applications', 'own_telephone', 'string'),
  ('credit_applications', 'foreign_worker', 'string'),
  ('credit_applications', 'class', 'string'),
  ('house_listings', 'listing_id', 'bigint'),
  ('house_listings', 'listed_at', 'timestamp_ntz'),
  ('house_listings', 'price', 'bigint'),
  ('house_listings', 'area', 'bigint'),
  ('house_listings', 'bedrooms', 'bigint'),
  ('house_listings', 'bathrooms', 'bigint'),
  ('house_listings', 'stories', 'bigint'),
  ('house_listings', 'mainroad', 'string'),
  ('house_listings', 'guestroom', 'string'),
  ('house_listings', 'basement', 'string'),
  ('house_listings', 'hotwaterheating', 'string'),
  ('house_listings', 'airconditioning', 'string'),
  ('house_listings', 'parking', 'bigint'),
  ('house_listings', 'prefarea', 'string'),
  ('house_listings', 'furnishing_status', 'string'),
  ('house_listings', 'price_per_area', 'double'),
  ('house_listings', 'agent_note', 'string'),
  ('screening_visits', 'visit_id', 'bigint'),
  ('screening_visits', 'patient_ref', 'bigint'),
  ('screening_visits', 'visited_at', 'timestamp_ntz'),
  ('screening_visits', 'pregnancies', 'bigint'),
  ('screening_visits', 'glucose', 'bigint'),
  ('screening_visits', 'blood_pressure', 'bigint'),
  ('screening_visits', 'skin_thickness', 'bigint'),
  ('screening_visits', 'insulin', 'bigint'),
  ('screening_visits', 'bmi', 'double'),
  ('screening_visits', 'pedigree', 'double'),
  ('screening_visits', 'age', 'bigint'),
  ('screening_visits', 'outcome', 'bigint'),
  ('tumor_cases', 'case_id', 'bigint'),
  ('tumor_cases', 'registered_at', 'timestamp_ntz'),
  ('tumor_cases', 'age_group', 'string'),
  ('tumor_cases', 'sex', 'string'),
  ('tumor_cases', 'histologic_type', 'string'),
  ('tumor_cases', 'degree_of_diffe', 'string'),
  ('tumor_cases', 'bone', 'string'),
  ('tumor_cases', 'bone_marrow', 'string'),
  ('tumor_cases', 'lung', 'string'),
  ('tumor_cases', 'pleura', 'string'),
  ('tumor_cases', 'peritoneum', 'string'),
  ('tumor_cases', 'liver', 'string'),
  ('tumor_cases', 'brain', 'string'),
  ('tumor_cases', 'skin', 'string'),
  ('tumor_cases', 'neck', 'string'),
  ('tumor_cases', 'supraclavicular', 'string'),
  ('tumor_cases', 'axillar', 'string'),
  ('tumor_cases', 'mediastinum', 'string'),
  ('tumor_cases', 'abdominal', 'string'),
  ('tumor_cases', 'class', 'string')),
ids AS (
  SELECT DISTINCT 'census_records' AS dataset, "record_id"::BIGINT AS row_id FROM census_records UNION ALL
  SELECT DISTINCT 'credit_applications' AS dataset, "application_id"::BIGINT AS row_id FROM credit_applications UNION ALL
  SELECT DISTINCT 'house_listings' AS dataset, "listing_id"::BIGINT AS row_id FROM house_listings UNION ALL
  SELECT DISTINCT 'screening_visits' AS dataset, "visit_id"::BIGINT AS row_id FROM screening_visits UNION ALL
  SELECT DISTINCT 'tumor_cases' AS dataset, "case_id"::BIGINT AS row_id FROM tumor_cases
),
e AS (SELECT DISTINCT * FROM cell_edits WHERE dataset IN ('census_records', 'credit_applications', 'house_listings', 'screening_visits', 'tumor_cases')),
v AS (
  SELECT e.edit_seq, e.dataset, e.action,
         CASE WHEN e.action IN ('set_cell', 'delete_row') AND NOT EXISTS (SELECT 1 FROM ids WHERE ids.dataset = e.dataset AND ids.row_id = e.row_id) THEN 'unknown_row'
              WHEN e.action IN ('set_cell', 'drop_column') AND c.col_type IS NULL THEN 'unknown_column'
              WHEN e.action = 'set_cell' AND e.new_value IS NOT NULL AND (
                   (c.col_type IN ('bigint', 'int') AND NOT regexp_matches(e.new_value, '^[+-]?[0-9]+$'))
                OR (c.col_type = 'double' AND NOT regexp_matches(e.new_value, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$'))) THEN 'bad_value'
         END AS reason
  FROM e LEFT JOIN cols c ON c.dataset = e.dataset AND c.column_name = e.column_name)
SELECT edit_seq, dataset, action, reason FROM v WHERE reason IS NOT NULL
