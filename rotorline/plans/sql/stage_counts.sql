WITH loadable AS (
    SELECT count(partition_no) AS sent, count(id) > 0 AS landed,
           * EXCLUDE (id, partition_no, msg_offset, broker_ts)
    FROM (SELECT * FROM topic_events UNION ALL BY NAME SELECT * FROM turbine_readings)
    GROUP BY ALL
)
SELECT 'log_lines' AS stage, count(*) AS record_count FROM log_lines
UNION ALL SELECT 'log_blank', count(*) FROM judged_lines WHERE verdict = 'blank'
UNION ALL SELECT 'log_invalid', count(*) FROM judged_lines WHERE verdict = 'invalid'
UNION ALL SELECT 'log_valid', count(*) FROM judged_lines WHERE verdict = 'valid'
UNION ALL SELECT 'topic_messages', count(*) FROM topic_messages
UNION ALL SELECT 'topic_rejected', count(reason) FROM judged_messages
UNION ALL SELECT 'topic_loadable', count(*) FROM topic_events
UNION ALL SELECT 'topic_landed', coalesce(sum(sent), 0)::BIGINT FROM loadable WHERE landed
UNION ALL SELECT 'topic_pending', coalesce(sum(sent), 0)::BIGINT FROM loadable WHERE NOT landed
UNION ALL SELECT 'table_rows', count(*) FROM turbine_readings
