-- Seeded unstratified 70/30 split of screening visits.
SELECT visit_id, CASE WHEN ('0x' || substr(md5('42:' || visit_id::VARCHAR), 1, 15))::BIGINT % 10000 < 3000 THEN 'test' ELSE 'train' END AS split FROM screening_visits
