WITH points AS (
    SELECT group_name, partition_no, committed_offset,
           CASE WHEN committed_offset IS NULL THEN 'none'
                WHEN committed_offset < oldest THEN 'expired'
                WHEN committed_offset > newest + 1 THEN 'beyond_end'
                ELSE 'valid' END AS position_state,
           if(position_state = 'valid', committed_offset, oldest) AS resumed_from,
           if(position_state = 'expired', oldest - committed_offset, 0) AS skipped_offsets
    FROM (
        SELECT unnest(['loader', 'loader_old']) AS group_name, partition_no,
               min(msg_offset) AS oldest, max(msg_offset) AS newest
        FROM topic_messages GROUP BY partition_no
    )
    LEFT JOIN (
        SELECT group_name, partition_no, arg_max(next_offset, commit_id) AS committed_offset
        FROM group_commits GROUP BY ALL
    ) USING (group_name, partition_no)
)
SELECT points.*,
       count(*) FILTER (msg_offset >= resumed_from AND reason IS NULL) AS loaded,
       count(reason) FILTER (msg_offset >= resumed_from) AS rejected
FROM points JOIN judged_messages USING (partition_no)
GROUP BY ALL
