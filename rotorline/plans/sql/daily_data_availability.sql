WITH used AS (
    SELECT turbine_id, timezone('UTC', ts)::DATE AS event_day, floor(epoch(ts) / 60) AS minute,
           bool_and(coalesce(value BETWEEN min_value AND max_value, false)) AS complete
    FROM turbine_readings
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (id, turbine_id, ts))))
    JOIN metric_domains USING (metric)
    WHERE ts IS NOT NULL AND turbine_id IN (SELECT turbine_id FROM turbine_roster)
    GROUP BY id, turbine_id, ts
)
SELECT turbine_id, event_day, fleet_minutes, count(DISTINCT minute) AS reported_minutes,
       count(DISTINCT minute) FILTER (complete) AS complete_minutes,
       reported_minutes / fleet_minutes AS availability
FROM (
    SELECT *, unnest((SELECT list(turbine_id) FROM turbine_roster)) AS turbine_id
    FROM (SELECT event_day, count(DISTINCT minute) AS fleet_minutes FROM used GROUP BY event_day)
)
LEFT JOIN used USING (turbine_id, event_day)
GROUP BY turbine_id, event_day, fleet_minutes
