-- Landed files that cannot be validated: not a ZIP workbook, or no sheet could be read.
SELECT file_id, file_name,
       CASE WHEN head_bytes[1:2] <> '\x50\x4B'::BLOB OR head_bytes IS NULL THEN 'not_a_workbook'
            ELSE 'unreadable_workbook' END AS reason,
       CASE WHEN head_bytes[1:2] <> '\x50\x4B'::BLOB OR head_bytes IS NULL
            THEN decode(head_bytes) END AS preview
FROM report_files
WHERE head_bytes[1:2] <> '\x50\x4B'::BLOB OR head_bytes IS NULL OR sheet_name IS NULL
