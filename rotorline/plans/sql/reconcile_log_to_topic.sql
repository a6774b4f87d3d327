SELECT turbine_id, timezone('UTC', ts)::DATE AS event_day, sum(least(a, b))::BIGINT AS matched,
       sum(greatest(a - b, 0))::BIGINT AS unpublished,
       sum(CASE WHEN a > 0 THEN greatest(b - a, 0) ELSE 0 END)::BIGINT AS republished,
       sum(CASE WHEN a = 0 THEN b ELSE 0 END)::BIGINT AS topic_only
FROM (
    SELECT * EXCLUDE (file_id, line_no, partition_no, msg_offset, broker_ts),
           count(file_id) AS a, count(partition_no) AS b
    FROM (SELECT * FROM log_events UNION ALL BY NAME SELECT * FROM topic_events)
    WHERE turbine_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
