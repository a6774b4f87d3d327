SELECT time_bucket(INTERVAL 1 MINUTE, broker_ts) AS minute_start, count(*) AS messages,
       count(*) - count(reason) AS loaded, count(reason) AS rejected,
       sum(coalesce(octet_length(payload), 0))::BIGINT AS payload_bytes,
       count(reason) / count(*) AS reject_rate
FROM judged_messages GROUP BY ALL
