SELECT file_id,
       CASE WHEN contains(stripped, chr(0)) THEN 'nul_bytes'
            WHEN starts_with(stripped, chr(65279)) THEN 'byte_order_mark'
            WHEN NOT contains(stripped, '{') THEN 'plain_text'
            WHEN contains(stripped[2:], '{"Turbine_ID"') THEN 'glued'
            WHEN NOT contains(stripped, '}') THEN 'cut_off'
            WHEN NOT ends_with(stripped, '}') THEN 'trailing_text'
            ELSE 'bad_syntax' END AS damage,
       count(*) AS line_count, min(line_no) AS first_line, max(line_no) AS last_line
FROM judged_lines WHERE verdict = 'invalid'
GROUP BY ALL
