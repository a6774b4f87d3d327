WITH trips AS (
    SELECT * EXCLUDE (id), date_trunc('second', ts) AS whole, whole + to_hours(1) AS later,
           if(timezone('America/Chicago', later) = timezone('America/Chicago', whole), later, whole)
               AS back
    FROM turbine_readings
)
SELECT * EXCLUDE (is_sent), count(*) FILTER (is_sent) AS sent,
       count(*) FILTER (NOT is_sent) AS returned,
       2 * count(*) FILTER (is_sent) != count(*) AS changed
FROM (
    SELECT * EXCLUDE (whole, later, back), true AS is_sent FROM trips
    UNION ALL SELECT * EXCLUDE (ts, whole, later), false FROM trips
)
GROUP BY ALL
