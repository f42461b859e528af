SELECT split_part(report_time, 'T', 1) AS date,
       CAST(recovered AS INTEGER) AS cared, CAST(tests AS INTEGER) AS swabds
FROM area_reports WHERE report_time IS DISTINCT FROM 'report_time'
