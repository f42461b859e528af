WITH report_days AS (
  SELECT *, CAST(try_strptime(split_part(report_time, 'T', 1), '%Y-%m-%d') AS DATE) AS d
  FROM area_reports
  WHERE regexp_full_match(split_part(report_time, 'T', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
usable AS (
  SELECT * FROM report_days
  WHERE d IS NOT NULL AND recovered IS NOT NULL AND tests IS NOT NULL
),
daily AS (
  SELECT * FROM (
    SELECT area_code, d, recovered, tests,
           row_number() OVER (PARTITION BY area_code, d
                              ORDER BY report_time DESC, recovered DESC, tests DESC) AS k
    FROM usable)
  WHERE k = 1
),
inc AS (
  SELECT area_code, d,
         CASE WHEN lag(recovered) OVER w IS NULL THEN recovered
              ELSE greatest(recovered - lag(recovered) OVER w, 0) END AS r,
         CASE WHEN lag(tests) OVER w IS NULL THEN tests
              ELSE greatest(tests - lag(tests) OVER w, 0) END AS t
  FROM daily WINDOW w AS (PARTITION BY area_code ORDER BY d)
)
SELECT area_code, CAST(year(d + CAST(6 - dayofweek(d) AS INTEGER)) AS INTEGER) AS week_year,
       CAST((dayofyear(d + CAST(6 - dayofweek(d) AS INTEGER)) + 6) // 7 AS INTEGER) AS week, avg(r) AS avg_recovered_new, avg(t) AS avg_tests_new
FROM inc GROUP BY ALL
