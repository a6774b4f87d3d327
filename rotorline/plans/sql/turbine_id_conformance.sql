SELECT turbine_id,
       CASE WHEN turbine_id IS NULL THEN 'missing'
            WHEN count(id) = 0 THEN 'silent'
            WHEN count(site_id) > 0 THEN 'known'
            WHEN regexp_full_match(turbine_id, 'Turbine_[1-9][0-9]*') THEN 'unlisted'
            ELSE 'malformed' END AS status,
       count(id) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM turbine_readings FULL JOIN turbine_roster USING (turbine_id)
GROUP BY turbine_id
