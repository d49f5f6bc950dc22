-- Vessel key: upper-cased ship name with white-space runs collapsed ('' for null or blank);
-- report key: stripped report id, '__MISSING__' for null.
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
)
SELECT file_id, source_row,
       COALESCE(trim(regexp_replace(upper(ship_name), '[ \t\n\r]+', ' ', 'g')), '') AS vessel_key,
       COALESCE(trim(report_id, ' ' || chr(9) || chr(10) || chr(13)), '__MISSING__') AS report_key
FROM kept
