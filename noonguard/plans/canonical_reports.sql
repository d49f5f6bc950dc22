-- Reports of readable current files as raw field text, numbered densely from 2 per file.
WITH latest AS (
    SELECT file_name, arg_max(file_id, (landed_at, file_id)) AS file_id
    FROM report_files GROUP BY file_name
), readable AS (
    SELECT f.file_id, f.file_name, f.sheet_name FROM report_files f JOIN latest USING (file_id)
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
SELECT k.file_id, k.source_row,
       CAST(1 + ROW_NUMBER() OVER (PARTITION BY k.file_id ORDER BY k.source_row) AS BIGINT) AS excel_row,
       r.file_name, r.sheet_name,
       k.report_id, k.ship_name, k.fleet, k.report_type, k.start_gmt, k.end_gmt, k.time_since_last,
       k.state_name, k.steaming_time, k.calculated_slip, k.wind_force, k.me_load, k.total_dg_power,
       k.dg1_hours, k.dg2_hours, k.dg3_hours, k.dg4_hours, k.dg1_power, k.dg2_power, k.dg3_power,
       k.dg4_power, k.sfoc, k.torque_power, k.fw_produced, k.fw_consumed, k.sludge_incinerated,
       k.sludge_produced, k.total_consumption_24h, k.rob_mgo, k.reefer_load, k.difference_pct,
       k.distance_over_ground, k.speed_over_ground, k.boiler_cons_24h, k.dg_cons_24h
FROM kept k JOIN readable r USING (file_id)
