-- The last value of each top-level key of each JSON object.
SELECT text, json_key, arg_max(kind, place) AS kind, arg_max_null(content, place) AS content
FROM (
    SELECT text, unnest(json_keys(text)) AS json_key,
           generate_subscripts(json_keys(text), 1) AS place,
           unnest(json_type(text, '$.*')) AS kind,
           unnest(json_extract_string(text, '$.*')) AS content
    FROM json_texts WHERE is_object
)
GROUP BY ALL
