SELECT DISTINCT * EXCLUDE (partition_no, msg_offset, broker_ts) FROM identified_events
