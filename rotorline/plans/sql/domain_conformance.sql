SELECT metric, count(id) AS row_count,
       count(id) FILTER (value IS NULL) AS null_count,
       count(*) FILTER (isnan(value)) AS nan_count,
       count(*) FILTER (value < min_value) AS below_count,
       count(*) FILTER (value > max_value AND NOT isnan(value)) AS above_count,
       count(*) FILTER (value BETWEEN min_value AND max_value) AS in_range_count,
       count(*) FILTER (metric = 'hub_speed' AND isfinite(value) AND value <> floor(value))
           AS fraction_count,
       min(value) FILTER (isfinite(value)) AS min_seen,
       max(value) FILTER (isfinite(value)) AS max_seen
FROM metric_domains
LEFT JOIN (
    SELECT * FROM turbine_readings
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (id, turbine_id, ts))))
) USING (metric)
GROUP BY metric
