WITH reports AS (
    SELECT DISTINCT site_id, turbine_id, ts
    FROM turbine_readings JOIN turbine_roster USING (turbine_id) WHERE ts IS NOT NULL
), pauses AS (
    SELECT site_id, turbine_id, lag(ts) OVER (PARTITION BY turbine_id ORDER BY ts) AS gap_start,
           ts AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
    FROM reports QUALIFY gap_seconds > 30
)
SELECT * EXCLUDE (site_id), floor(gap_seconds / 8)::BIGINT - 1 AS missed_cycles, (
    SELECT count(*) FROM reports r
    WHERE r.site_id = p.site_id AND r.turbine_id <> p.turbine_id AND ts > gap_start AND ts < gap_end
) AS site_reports
FROM pauses p
