-- Groups of credit applications with equal features but different classes.
WITH l AS (SELECT * FROM credit_applications WHERE class IS NOT NULL),
g AS (SELECT min(application_id) AS first_id, count(*)::BIGINT AS n_rows, list_sort(list(DISTINCT class)) AS labels FROM l GROUP BY "checking_status", "duration_months", "credit_history", "purpose", "credit_amount", "savings_status", "employment_years", "installment_rate", "personal_status", "age", "housing", "existing_credits", "job", "dependents", "own_telephone", "foreign_worker" HAVING count(DISTINCT class) > 1)
SELECT first_id, n_rows, labels, round_even(100.0 * (SELECT sum(n_rows) FROM g) / (SELECT count(*) FROM l), 2) AS pct_total FROM g
