-- Accepted messages that name a turbine and a time.
SELECT * FROM topic_events WHERE turbine_id IS NOT NULL AND ts IS NOT NULL
