-- Five folds per class in ascending case_id order.
SELECT case_id, class, ((row_number() OVER (PARTITION BY class ORDER BY case_id) - 1) % 5)::INTEGER AS fold FROM tumor_cases WHERE class IS NOT NULL
