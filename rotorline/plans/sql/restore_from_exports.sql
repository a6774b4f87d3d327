SELECT * EXCLUDE (export_id, line_no, good) FROM dump_records
WHERE good AND id NOT IN (SELECT id FROM turbine_readings)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY export_id DESC, line_no DESC) = 1
