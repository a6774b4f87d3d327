SELECT timezone('UTC', ts)::DATE AS event_day, count(*) AS row_count,
       count(DISTINCT turbine_id) AS turbines, min(id) AS min_id, max(id) AS max_id,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM turbine_readings GROUP BY ALL
