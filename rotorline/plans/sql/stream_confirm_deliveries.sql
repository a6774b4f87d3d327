SELECT DISTINCT run_id, file_id, line_no, r.partition_no, r.msg_offset,
       broker_ts IS NOT NULL AS confirmed, broker_ts
FROM delivery_reports r
LEFT JOIN topic_messages m
       ON m.partition_no = r.partition_no AND m.msg_offset = r.msg_offset
      AND abs(epoch_us(broker_ts) - epoch_us(report_ts)) <= 300e6
WHERE error_text IS NULL
