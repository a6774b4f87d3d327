-- The publisher's verdict on each log line.
SELECT file_id, line_no, stripped,
       CASE WHEN stripped = '' THEN 'blank'
            WHEN stripped IN (SELECT text FROM json_texts) THEN 'valid'
            ELSE 'invalid' END AS verdict
FROM stripped_lines
