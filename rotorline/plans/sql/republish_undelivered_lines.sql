SELECT file_id, line_no, stripped AS source_line, count(DISTINCT run_id) AS failed_runs,
       last(error_text ORDER BY report_ts, run_id) AS last_error
FROM judged_lines LEFT JOIN delivery_reports USING (file_id, line_no)
WHERE verdict = 'valid'
GROUP BY ALL
HAVING count(run_id) = count(error_text)
