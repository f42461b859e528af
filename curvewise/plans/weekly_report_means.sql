WITH report_days AS (
  SELECT *, CAST(try_strptime(split_part(report_time, 'T', 1), '%Y-%m-%d') AS DATE) AS d
  FROM area_reports
  WHERE regexp_full_match(split_part(report_time, 'T', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
usable AS (
  SELECT * FROM report_days
  WHERE d IS NOT NULL AND recovered IS NOT NULL AND tests IS NOT NULL
)
SELECT area_code, CAST(year(d + CAST(6 - dayofweek(d) AS INTEGER)) AS INTEGER) AS week_year,
       CAST((dayofyear(d + CAST(6 - dayofweek(d) AS INTEGER)) + 6) // 7 AS INTEGER) AS week,
       avg(recovered) AS avg_recovered, avg(tests) AS avg_tests
FROM usable GROUP BY ALL ORDER BY 1, 2, 3
