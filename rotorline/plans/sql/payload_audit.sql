SELECT partition_no, count(*) AS messages,
       count(*) FILTER (shape = 'no_payload') AS no_payload,
       count(*) FILTER (shape = 'not_utf8') AS not_utf8,
       count(*) FILTER (shape = 'not_json') AS not_json,
       count(*) FILTER (shape = 'not_object') AS not_object,
       count(*) FILTER (shape = 'object') AS objects,
       count(*) FILTER (shape = 'object' AND coalesce(known, 0) < 14) AS with_missing_keys,
       count(*) FILTER (total > known) AS with_unknown_keys
FROM judged_messages
LEFT JOIN (
    SELECT text, count(*) AS total,
           count(*) FILTER (metric IS NOT NULL OR json_key IN ('Turbine_ID', 'Timestamp')) AS known
    FROM json_members LEFT JOIN metric_domains USING (json_key) GROUP BY text
) USING (text)
GROUP BY partition_no
