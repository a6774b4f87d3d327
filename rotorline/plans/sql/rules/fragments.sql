-- The brace-free stretches between { and } in each log line, numbered from 1.
SELECT file_id, line_no, generate_subscripts(found, 1)::INTEGER AS fragment_no,
       unnest(found) AS text
FROM (SELECT *, regexp_extract_all(line, '\{[^{}]*\}') AS found FROM log_lines)
