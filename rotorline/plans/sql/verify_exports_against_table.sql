WITH dumps AS (
    SELECT export_id, count(*) FILTER (NOT good) AS rejected,
           count(*) FILTER (good AND stored IS NULL) AS not_in_table,
           count(*) FILTER (good AND stored IS NOT DISTINCT FROM dumped) AS identical,
           count(stored) FILTER (good AND stored IS DISTINCT FROM dumped) AS changed,
           min(id) FILTER (good) AS first_id, max(id) FILTER (good) AS last_id
    FROM (SELECT DISTINCT export_id FROM export_lines)
    LEFT JOIN (
        SELECT export_id, id, good, row(*COLUMNS(* EXCLUDE (export_id, line_no, good))) AS dumped
        FROM dump_records
    ) USING (export_id)
    LEFT JOIN (SELECT id, row(*COLUMNS(*)) AS stored FROM turbine_readings) USING (id)
    GROUP BY export_id
)
SELECT *, (
    SELECT count(*) FROM turbine_readings
    WHERE id BETWEEN first_id AND last_id
      AND id NOT IN (SELECT id FROM dump_records r WHERE good AND r.export_id = dumps.export_id)
) AS not_exported
FROM dumps
