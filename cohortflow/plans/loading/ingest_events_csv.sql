SELECT file_name, count(line_no) AS records, count(*) FILTER (bad) AS bad_records,
       bad_records = 0 AS accepted, if(accepted, records, 0) AS rows_loaded
FROM (SELECT DISTINCT file_name FROM event_csv_lines) LEFT JOIN csv_checked USING (file_name)
GROUP BY file_name
