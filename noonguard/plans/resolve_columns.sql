-- Per readable current file and field: the bound header (best alias rank, right-most header).
WITH latest AS (
    SELECT file_name, arg_max(file_id, (landed_at, file_id)) AS file_id
    FROM report_files GROUP BY file_name
), readable AS (
    SELECT f.file_id FROM report_files f JOIN latest USING (file_id)
    WHERE f.head_bytes[1:2] = '\x50\x4B'::BLOB AND f.sheet_name IS NOT NULL
), norm_headers AS (
    SELECT file_id, position, header,
           replace(replace(lower(trim(header, ' ' || chr(9) || chr(10) || chr(13))), chr(10), ' '), '  ', ' ') AS norm
    FROM sheet_headers WHERE file_id IN (SELECT file_id FROM readable)
), norm_aliases AS (
    SELECT column_key, alias_rank,
           replace(replace(lower(trim(alias, ' ' || chr(9) || chr(10) || chr(13))), chr(10), ' '), '  ', ' ') AS norm
    FROM field_aliases
), bound AS (
    SELECT h.file_id, a.column_key, arg_min(h.header, (a.alias_rank, -h.position)) AS header
    FROM norm_headers h JOIN norm_aliases a USING (norm)
    GROUP BY h.file_id, a.column_key
), lists AS (
    SELECT column_key, string_agg(alias, ', ' ORDER BY alias_rank) AS aliases
    FROM field_aliases GROUP BY column_key
)
SELECT r.file_id, l.column_key, COALESCE(b.header, '') AS matched_column, l.aliases
FROM readable r CROSS JOIN lists l
LEFT JOIN bound b ON b.file_id = r.file_id AND b.column_key = l.column_key
