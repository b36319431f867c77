-- Seeded sample of 10,000 screening visits (smallest md5-based hash, ties by id).
SELECT visit_id, patient_ref, glucose, outcome FROM screening_visits ORDER BY ('0x' || substr(md5('42:' || visit_id::VARCHAR), 1, 15))::BIGINT, visit_id LIMIT 10000
