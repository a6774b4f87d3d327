SELECT file_id, count(*) AS lines_read,
       count(*) FILTER (verdict = 'blank') AS blank,
       count(*) FILTER (verdict = 'invalid') AS invalid,
       count(*) FILTER (verdict = 'valid') AS published
FROM judged_lines GROUP BY file_id
