-- Start and end timestamps read in the first accepted form; report_date is the start's date.
WITH latest AS (
    SELECT file_name, arg_max(file_id, (landed_at, file_id)) AS file_id
    FROM report_files GROUP BY file_name
), readable AS (
    SELECT f.file_id FROM report_files f JOIN latest USING (file_id)
    WHERE f.head_bytes[1:2] = '\x50\x4B'::BLOB AND f.sheet_name IS NOT NULL
), kept AS (
    SELECT DISTINCT * FROM noon_reports
    WHERE file_id IN (SELECT file_id FROM readable)
      AND COALESCE(report_id, ship_name, fleet, report_type, start_gmt, end_gmt, time_since_last,
                   state_name, steaming_time, calculated_slip, wind_force, me_load, total_dg_power,
                   dg1_hours, dg2_hours, dg3_hours, dg4_hours, dg1_power, dg2_power, dg3_power,
                   dg4_power, sfoc, torque_power, fw_produced, fw_consumed, sludge_incinerated,
                   sludge_produced, total_consumption_24h, rob_mgo, reefer_load, difference_pct,
                   distance_over_ground, speed_over_ground, boiler_cons_24h, dg_cons_24h) IS NOT NULL
), parsed AS (
    SELECT file_id, source_row,
        CASE WHEN regexp_full_match(trim(start_gmt), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?|[0-9]{2}/[0-9]{2}/[0-9]{4}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?')
             THEN try_strptime(trim(start_gmt), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M',
                  '%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M', '%Y-%m-%d',
                  '%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M', '%m/%d/%Y']) END AS start_gmt,
        CASE WHEN regexp_full_match(trim(end_gmt), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?|[0-9]{2}/[0-9]{2}/[0-9]{4}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?')
             THEN try_strptime(trim(end_gmt), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M',
                  '%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M', '%Y-%m-%d',
                  '%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M', '%m/%d/%Y']) END AS end_gmt
    FROM kept
)
SELECT file_id, source_row, start_gmt, end_gmt, CAST(start_gmt AS DATE) AS report_date FROM parsed
