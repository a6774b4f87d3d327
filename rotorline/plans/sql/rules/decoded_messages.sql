-- Messages with their payload as text, which is null unless the bytes are strict UTF-8.
SELECT *, try(decode(payload)) AS text FROM topic_messages
