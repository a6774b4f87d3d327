WITH carried AS (
    SELECT partition_no, msg_offset,
           max(CASE WHEN kind = 'VARCHAR' THEN content
                    WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN regexp_extract(text, '(?s).*"Firmware"\s*:\s*([^\s,}]+)', 1)
               END) FILTER (json_key = 'Firmware') AS firmware,
           bool_or(content = 'true') FILTER (json_key = 'Heater_On' AND kind = 'BOOLEAN')
               AS heater_on
    FROM decoded_messages JOIN json_members USING (text)
    GROUP BY ALL
), latest AS (
    SELECT event, arg_max(firmware, (broker_ts, partition_no, msg_offset)) AS firmware,
           arg_max(heater_on, (broker_ts, partition_no, msg_offset)) AS heater_on
    FROM (
        SELECT partition_no, msg_offset, broker_ts,
               struct_pack(*COLUMNS(* EXCLUDE (partition_no, msg_offset, broker_ts))) AS event
        FROM identified_events
    ) JOIN carried USING (partition_no, msg_offset)
    GROUP BY event
)
SELECT id, event.turbine_id, event.ts, firmware, heater_on
FROM (SELECT id, struct_pack(*COLUMNS(* EXCLUDE (id))) AS event FROM turbine_readings)
LEFT JOIN latest USING (event)
