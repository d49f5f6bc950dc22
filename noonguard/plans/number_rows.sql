-- Kept sheet rows of every file version, deduplicated, numbered densely from 2 per file.
WITH kept AS (
    SELECT DISTINCT file_id, source_row
    FROM noon_reports
    WHERE COALESCE(report_id, ship_name, fleet, report_type, start_gmt, end_gmt, time_since_last,
                   state_name, steaming_time, calculated_slip, wind_force, me_load, total_dg_power,
                   dg1_hours, dg2_hours, dg3_hours, dg4_hours, dg1_power, dg2_power, dg3_power,
                   dg4_power, sfoc, torque_power, fw_produced, fw_consumed, sludge_incinerated,
                   sludge_produced, total_consumption_24h, rob_mgo, reefer_load, difference_pct,
                   distance_over_ground, speed_over_ground, boiler_cons_24h, dg_cons_24h) IS NOT NULL
)
SELECT file_id, source_row,
       CAST(1 + ROW_NUMBER() OVER (PARTITION BY file_id ORDER BY source_row) AS BIGINT) AS excel_row
FROM kept
