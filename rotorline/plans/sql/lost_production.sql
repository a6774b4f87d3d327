WITH scored AS (
    SELECT turbine_id, ts, stored.power, plausible.power IS NOT NULL AS running,
           median(plausible.power) OVER (
               PARTITION BY turbine_id, floor(plausible.wind_speed * 2 + 0.5)) AS usual,
           lead(epoch_us(ts)) OVER (PARTITION BY turbine_id ORDER BY ts) - epoch_us(ts) AS pause,
           CASE WHEN pause <= 60e6 THEN pause ELSE 0 END AS micros, micros / 3600e6 AS hours
    FROM latest_readings AS stored JOIN plausible_readings AS plausible USING (id, turbine_id, ts)
    WHERE plausible.wind_speed IS NOT NULL
      AND stored.power BETWEEN 0 AND (SELECT max_value FROM metric_domains WHERE metric = 'power')
)
SELECT turbine_id, date_trunc('month', timezone('UTC', ts))::DATE AS month_start,
       sum(hours) AS covered_hours,
       (max(epoch_us(ts) + micros) - min(epoch_us(ts)) - sum(micros)) / 3600e6 AS silent_hours,
       coalesce(sum(hours) FILTER (NOT running), 0) AS stopped_hours,
       coalesce(sum(hours) FILTER (curtailed), 0) AS curtailed_hours,
       coalesce(sum(hours * (usual - power)) FILTER (NOT running), 0) AS stopped_kwh,
       coalesce(sum(hours * (usual - power)) FILTER (curtailed), 0) AS curtailed_kwh,
       stopped_kwh + curtailed_kwh AS lost_kwh
FROM (SELECT *, running AND power < usual * 0.75 AS curtailed FROM scored)
GROUP BY turbine_id, month_start
