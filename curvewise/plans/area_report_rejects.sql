WITH typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(report_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(report_time, '%Y-%m-%dT%H:%M:%S') END AS ts
  FROM area_reports
)
SELECT report_time, area_code,
       CASE WHEN ts IS NULL THEN 'bad_time'
            WHEN recovered IS NULL THEN 'null_recovered'
            ELSE 'null_tests' END AS reason
FROM typed WHERE ts IS NULL OR recovered IS NULL OR tests IS NULL
