SELECT file_name, line_no, malformed,
       CASE WHEN NOT malformed THEN COLUMNS(* EXCLUDE (file_name, line_no, malformed, sound)) END
FROM csv_records
