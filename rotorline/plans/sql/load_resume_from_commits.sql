SELECT partition_no, msg_offset,
       CASE WHEN reason IS NULL THEN 'loaded' ELSE 'rejected' END AS outcome,
       CASE WHEN reason IS NULL THEN turbine_id END AS turbine_id,
       CASE WHEN reason IS NULL THEN ts END AS ts
FROM judged_messages
LEFT JOIN (
    SELECT partition_no, arg_max(next_offset, commit_id) AS start_offset
    FROM group_commits WHERE group_name = 'loader' GROUP BY partition_no
) USING (partition_no)
WHERE start_offset IS NULL OR msg_offset >= start_offset
