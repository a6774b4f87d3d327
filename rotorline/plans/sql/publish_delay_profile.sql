SELECT site_id, publish_day, count(*) AS messages, count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay > 3600) AS over_hour,
       list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS p50_delay,
       list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_delay,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay,
       max(delay) AS max_delay
FROM (
    SELECT site_id, timezone('UTC', broker_ts)::DATE AS publish_day,
           (epoch_us(broker_ts) - epoch_us(ts)) / 1e6 AS delay
    FROM topic_events LEFT JOIN turbine_roster USING (turbine_id) WHERE ts IS NOT NULL
)
GROUP BY site_id, publish_day
