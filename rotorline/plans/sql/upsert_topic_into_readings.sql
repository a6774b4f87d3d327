SELECT * EXCLUDE (id, partition_no, msg_offset, broker_ts),
       CASE WHEN broker_ts IS NULL THEN 'table'
            WHEN count(id) OVER moment > 0 THEN 'updated'
            ELSE 'inserted' END AS origin
FROM (SELECT * FROM latest_readings UNION ALL BY NAME SELECT * FROM identified_events)
WINDOW moment AS (PARTITION BY turbine_id, ts)
QUALIFY row_number() OVER (
    moment ORDER BY broker_ts DESC NULLS LAST, partition_no DESC, msg_offset DESC) = 1
