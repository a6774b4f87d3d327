SELECT partition_no, msg_offset, turbine_id, timestamp_text,
       CASE WHEN fits_standard THEN 'repeated' ELSE 'skipped' END AS kind,
       standard_ts AS loaded_ts,
       CASE WHEN NOT fits_standard THEN NULL
            WHEN standard_ts <= broker_ts THEN standard_ts ELSE summer_ts END AS resolved_ts
FROM judged_messages WHERE reason IS NULL AND fits_standard = fits_summer
