SELECT * EXCLUDE (file_id, line_no) FROM log_events
