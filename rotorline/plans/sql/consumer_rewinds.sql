SELECT *, (
    SELECT count(*) FROM topic_messages m
    WHERE m.partition_no = c.partition_no AND msg_offset >= to_offset AND msg_offset < from_offset
) AS replayed
FROM (
    SELECT commit_id, group_name, partition_no, commit_ts,
           lag(next_offset) OVER (PARTITION BY group_name, partition_no ORDER BY commit_id)
               AS from_offset,
           next_offset AS to_offset
    FROM group_commits
) c
WHERE to_offset < from_offset
