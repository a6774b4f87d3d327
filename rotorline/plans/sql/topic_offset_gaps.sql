SELECT *, last_missing - first_missing + 1 AS missing_count, (
    SELECT count(DISTINCT msg_offset) FROM delivery_reports r
    WHERE r.partition_no = g.partition_no AND error_text IS NULL
      AND msg_offset BETWEEN first_missing AND last_missing
) AS acknowledged
FROM (
    SELECT partition_no,
           lag(msg_offset) OVER (PARTITION BY partition_no ORDER BY msg_offset) + 1
               AS first_missing,
           msg_offset - 1 AS last_missing
    FROM topic_messages
) g
WHERE first_missing <= last_missing
