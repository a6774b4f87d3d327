WITH channels AS (
    SELECT a.metric AS metric_a, b.metric AS metric_b,
           unnest((SELECT list(DISTINCT site_id) FROM plausible_readings WHERE site_id IS NOT NULL))
               AS site_id
    FROM metric_domains a JOIN metric_domains b ON a.metric < b.metric
    WHERE NOT list_has_any([a.metric, b.metric], ['nacelle_position', 'wind_direction'])
)
SELECT site_id, metric_a, metric_b, count(x) AS pair_count,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM channels
LEFT JOIN (
    SELECT site_id, a.metric AS metric_a, b.metric AS metric_b, a.value AS x, b.value AS y
    FROM metric_values a JOIN metric_values b USING (id, turbine_id)
    JOIN turbine_roster USING (turbine_id)
) USING (site_id, metric_a, metric_b)
GROUP BY site_id, metric_a, metric_b
