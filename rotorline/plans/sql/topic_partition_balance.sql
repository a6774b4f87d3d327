WITH loads AS (
    SELECT timezone('UTC', broker_ts)::DATE AS publish_day, partition_no, count(*) AS held,
           sum(octet_length(payload))::BIGINT AS held_bytes
    FROM topic_messages GROUP BY ALL
)
SELECT publish_day, partition_no, coalesce(held, 0) AS messages,
       coalesce(held_bytes, 0) AS payload_bytes,
       messages * (SELECT count(DISTINCT partition_no) FROM loads) / day_total AS load_factor
FROM (SELECT publish_day, sum(held) AS day_total FROM loads GROUP BY ALL)
CROSS JOIN (SELECT DISTINCT partition_no FROM loads)
LEFT JOIN loads USING (publish_day, partition_no)
