SELECT * EXCLUDE (partition_no, msg_offset, broker_ts), count(*) OVER turbine AS events
FROM identified_events WHERE ts <= broker_ts
WINDOW turbine AS (PARTITION BY turbine_id)
QUALIFY row_number() OVER (
    turbine ORDER BY ts DESC, broker_ts DESC, partition_no DESC, msg_offset DESC) = 1
