SELECT partition_no, msg_offset, octet_length(payload) AS payload_bytes,
       CASE WHEN payload IS NULL THEN 'no_payload' WHEN text IS NULL THEN 'not_utf8' ELSE 'text' END
           AS outcome,
       text AS message_text
FROM decoded_messages
