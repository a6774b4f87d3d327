-- Log lines without Unicode white space and ASCII separators at their ends.
SELECT file_id, line_no,
       regexp_replace(line, '^[\t-\r\x1C-\x1F\x{85}\pZ]+|[\t-\r\x1C-\x1F\x{85}\pZ]+$', '', 'g')
           AS stripped
FROM log_lines
