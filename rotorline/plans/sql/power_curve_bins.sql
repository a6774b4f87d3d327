SELECT turbine_id, wind_bin, count(*) AS readings, avg(wind_speed) AS wind_speed_mean,
       avg(power) AS power_mean, median(power) AS power_median, stddev_samp(power) AS power_stddev
FROM binned_readings GROUP BY ALL
