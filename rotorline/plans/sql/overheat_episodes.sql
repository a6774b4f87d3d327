WITH marked AS (
    SELECT turbine_id, ts, generator_temp AS heat,
           heat <= 110 OR epoch_us(ts) - lag(epoch_us(ts)) OVER w > 60e6 AS breaks,
           lead(epoch_us(ts)) OVER w - epoch_us(ts) AS pause
    FROM plausible_readings WHERE generator_temp IS NOT NULL
    WINDOW w AS (PARTITION BY turbine_id ORDER BY ts)
), inside AS (
    SELECT *
    FROM (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY turbine_id ORDER BY ts) AS stretch
          FROM marked)
    QUALIFY max(heat) OVER (PARTITION BY turbine_id, stretch ORDER BY ts) > 120
)
SELECT turbine_id, min(ts) AS episode_start, max(ts) AS episode_end, count(*) AS readings,
       max(heat) AS peak_temp,
       last(CASE WHEN pause IS NULL THEN 'open' WHEN pause > 60e6 THEN 'silence' ELSE 'cooled' END
            ORDER BY ts) AS ended_by
FROM inside GROUP BY turbine_id, stretch
