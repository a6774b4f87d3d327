SELECT reader, partition_no, count(*) AS seen, count(*) FILTER (failed) AS failed,
       max(msg_offset) + 1 AS next_offset
FROM (
    SELECT 'loader' AS reader, partition_no, msg_offset, reason IS NOT NULL AS failed
    FROM judged_messages
    UNION ALL
    SELECT 'checker', partition_no, msg_offset, text IS NULL FROM decoded_messages
)
GROUP BY reader, partition_no
