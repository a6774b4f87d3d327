SELECT partition_no, msg_offset, hex(payload) AS payload_hex, reason, bad_keys
FROM judged_messages WHERE reason IS NOT NULL
