SELECT * EXCLUDE (broker_ts) FROM topic_events
