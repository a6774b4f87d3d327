SELECT run_id, partition_no, count(*) - count(error_text) AS delivered, count(error_text) AS failed,
       first(error_text ORDER BY alike DESC, error_text) FILTER (error_text IS NOT NULL)
           AS top_error,
       min(msg_offset) FILTER (error_text IS NULL) AS first_offset,
       max(msg_offset) FILTER (error_text IS NULL) AS last_offset,
       max(report_ts) AS last_report_ts
FROM (
    SELECT *, count(*) OVER (PARTITION BY run_id, partition_no, error_text) AS alike
    FROM (SELECT DISTINCT * FROM delivery_reports)
)
GROUP BY run_id, partition_no
