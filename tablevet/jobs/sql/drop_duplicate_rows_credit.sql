-- Credit applications without duplicates, keeping the smallest id per group.
SELECT application_id, submitted_at, purpose, class FROM (SELECT *, row_number() OVER (PARTITION BY "checking_status", "duration_months", "credit_history", "purpose", "credit_amount", "savings_status", "employment_years", "installment_rate", "personal_status", "age", "housing", "existing_credits", "job", "dependents", "own_telephone", "foreign_worker", "class" ORDER BY application_id) AS rn FROM credit_applications) WHERE rn = 1
