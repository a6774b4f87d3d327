WITH event_keys AS (
    SELECT json_key AS event_key FROM metric_domains UNION ALL VALUES ('Turbine_ID'), ('Timestamp')
)
SELECT json_key,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS value_type,
       count(*) AS messages, min(broker_ts) AS first_seen, max(broker_ts) AS last_seen,
       coalesce(json_key = event_key, false) AS expected, nullif(event_key, json_key) AS resembles
FROM decoded_messages JOIN json_members USING (text)
LEFT JOIN event_keys ON lower(json_key) = lower(event_key) AND strlen(json_key) = strlen(event_key)
GROUP BY ALL
