SELECT (SELECT coalesce(max(id), 0) FROM turbine_readings)
           + row_number() OVER (ORDER BY broker_ts, partition_no, msg_offset) AS id,
       partition_no, msg_offset
FROM topic_events
