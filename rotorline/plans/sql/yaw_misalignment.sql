SELECT turbine_id, month_start, readings, round(mean_abs_error, 9) AS mean_abs_error,
       CASE WHEN sqrt(east * east + north * north) >= 1e-6
            THEN coalesce(nullif(round(degrees(atan2(east, north)), 9), -180), 180) END AS bias
FROM (
    SELECT turbine_id, date_trunc('month', timezone('UTC', ts))::DATE AS month_start,
           count(*) AS readings, avg(least(abs(turn), 360 - abs(turn))) AS mean_abs_error,
           avg(sin(radians(turn))) AS east, avg(cos(radians(turn))) AS north
    FROM (SELECT *, wind_direction - nacelle_position AS turn FROM plausible_readings)
    WHERE turn IS NOT NULL GROUP BY ALL
)
WHERE readings >= 10
