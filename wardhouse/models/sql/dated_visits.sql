-- The appointments that took place at a known time.
SELECT * FROM appointment_facts WHERE status = 'completed' AND scheduled_at IS NOT NULL
