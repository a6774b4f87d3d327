SELECT * EXCLUDE (line_no, good) FROM dump_records WHERE good
