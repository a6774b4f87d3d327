-- Every message with its shape, the loader's reason for refusing it, and its typed fields.
SELECT *,
       CASE WHEN payload IS NULL THEN 'no_payload'
            WHEN text IS NULL THEN 'not_utf8'
            WHEN is_object IS NULL THEN 'not_json'
            WHEN NOT is_object THEN 'not_object'
            ELSE 'object' END AS shape,
       coalesce(nullif(shape, 'object'), fault) AS reason
FROM decoded_messages
LEFT JOIN json_texts USING (text)
LEFT JOIN (SELECT * FROM typed_texts WHERE NOT repaired) USING (text)
