-- Latest semantic-type choice per existing dataset column (exact names; repeats once).
WITH known(dataset, column_name) AS (VALUES
  ('census_records', 'record_id'),
  ('census_records', 'site_id'),
  ('census_records', 'collected_at'),
  ('census_records', 'loaded_at'),
  ('census_records', 'age'),
  ('census_records', 'workclass'),
  ('census_records', 'fnlwgt'),
  ('census_records', 'weight_copy'),
  ('census_records', 'education'),
  ('census_records', 'education_years'),
  ('census_records', 'marital_status'),
  ('census_records', 'occupation'),
  ('census_records', 'relationship'),
  ('census_records', 'gender'),
  ('census_records', 'capital_gain'),
  ('census_records', 'capital_loss'),
  ('census_records', 'hours_per_week'),
  ('census_records', 'native_country'),
  ('census_records', 'zip_code'),
  ('census_records', 'survey_version'),
  ('census_records', 'tax_bracket'),
  ('census_records', 'remarks'),
  ('census_records', 'income'),
  ('credit_applications', 'application_id'),
  ('credit_applications', 'submitted_at'),
  ('credit_applications', 'checking_status'),
  ('credit_applications', 'duration_months'),
  ('credit_applications', 'credit_history'),
  ('credit_applications', 'purpose'),
  ('credit_applications', 'credit_amount'),
  ('credit_applications', 'savings_status'),
  ('credit_applications', 'employment_years'),
  ('credit_applications', 'installment_rate'),
  ('credit_applications', 'personal_status'),
  ('credit_applications', 'age'),
  ('credit_applications', 'housing'),
  ('credit_applications', 'existing_credits'),
  ('credit_applications', 'job'),
  ('credit_applications', 'dependents'),
  ('credit_applications', 'own_telephone'),
  ('credit_applications', 'foreign_worker'),
  ('credit_applications', 'class'),
  ('house_listings', 'listing_id'),
  ('house_listings', 'listed_at'),
  ('house_listings', 'price'),
  ('house_listings', 'area'),
  ('house_listings', 'bedrooms'),
  ('house_listings', 'bathrooms'),
  ('house_listings', 'stories'),
  ('house_listings', 'mainroad'),
  ('house_listings', 'guestroom'),
  ('house_listings', 'basement'),
  ('house_listings', 'hotwaterheating'),
  ('house_listings', 'airconditioning'),
  ('house_listings', 'parking'),
  ('house_listings', 'prefarea'),
  ('house_listings', 'furnishing_status'),
  ('house_listings', 'price_per_area'),
  ('house_listings', 'agent_note'),
  ('screening_visits', 'visit_id'),
  ('screening_visits', 'patient_ref'),
  ('screening_visits', 'visited_at'),
  ('screening_visits', 'pregnancies'),
  ('screening_visits', 'glucose'),
  ('screening_visits', 'blood_pressure'),
  ('screening_visits', 'skin_thickness'),
  ('screening_visits', 'insulin'),
  ('screening_visits', 'bmi'),
  ('screening_visits', 'pedigree'),
  ('screening_visits', 'age'),
  ('screening_visits', 'outcome'),
  ('tumor_cases', 'case_id'),
  ('tumor_cases', 'registered_at'),
  ('tumor_cases', 'age_group'),
  ('tumor_cases', 'sex'),
  ('tumor_cases', 'histologic_type'),
  ('tumor_cases', 'degree_of_diffe'),
  ('tumor_cases', 'bone'),
  ('tumor_cases', 'bone_marrow'),
  ('tumor_cases', 'lung'),
  ('tumor_cases', 'pleura'),
  ('tumor_cases', 'peritoneum'),
  ('tumor_cases', 'liver'),
  ('tumor_cases', 'brain'),
  ('tumor_cases', 'skin'),
  ('tumor_cases', 'neck'),
  ('tumor_cases', 'supraclavicular'),
  ('tumor_cases', 'axillar'),
  ('tumor_cases', 'mediastinum'),
  ('tumor_cases', 'abdominal'),
  ('tumor_cases', 'class')),
d AS (SELECT DISTINCT * FROM column_types),
r AS (SELECT d.*, row_number() OVER (PARTITION BY d.dataset, d.column_name ORDER BY updated_at DESC) AS rn
      FROM d JOIN known USING (dataset, column_name))
SELECT dataset, column_name, semantic_type, is_target, updated_at FROM r WHERE rn = 1
