SELECT group_name, partition_no, committed_offset, min(msg_offset) AS start_offset,
       max(msg_offset) + 1 AS end_offset,
       count(*) FILTER (pending) AS lag_messages,
       min(broker_ts) FILTER (pending) AS oldest_pending_ts,
       coalesce(committed_offset < min(msg_offset), false) AS expired
FROM (
    SELECT *, coalesce(msg_offset >= committed_offset, true) AS pending
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT group_name) FROM group_commits)) AS group_name
        FROM topic_messages
    )
    LEFT JOIN (
        SELECT group_name, partition_no, arg_max(next_offset, commit_id) AS committed_offset
        FROM group_commits GROUP BY ALL
    ) USING (group_name, partition_no)
)
GROUP BY group_name, partition_no, committed_offset
