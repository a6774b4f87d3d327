SELECT partition_no, count(*) - count(reason) AS loaded, count(reason) AS rejected,
       count(*) AS distinct_offsets, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM judged_messages GROUP BY partition_no
