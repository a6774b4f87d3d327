SELECT file_id, stripped AS source_line, stripped AS payload
FROM judged_lines WHERE verdict = 'valid'
