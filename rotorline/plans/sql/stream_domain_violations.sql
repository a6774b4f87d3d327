SELECT partition_no, msg_offset, metric, turbine_id, site_id, ts, metric_value,
       CASE WHEN isnan(metric_value) THEN 'nan'
            WHEN metric_value < min_value THEN 'below'
            WHEN metric_value > max_value THEN 'above'
            WHEN metric = 'hub_speed' AND metric_value <> floor(metric_value) THEN 'fraction'
       END AS violation
FROM (SELECT * FROM topic_events) UNPIVOT (
    metric_value FOR metric
    IN (COLUMNS(* EXCLUDE (partition_no, msg_offset, broker_ts, turbine_id, ts))))
JOIN metric_domains USING (metric)
LEFT JOIN turbine_roster USING (turbine_id)
WHERE violation IS NOT NULL
