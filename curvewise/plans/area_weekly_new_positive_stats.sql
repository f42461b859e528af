WITH typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(report_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(report_time, '%Y-%m-%dT%H:%M:%S') END AS ts
  FROM area_reports
),
valid AS (
  SELECT area_code, ts, CAST(ts AS DATE) AS d, new_positive FROM typed
  WHERE ts IS NOT NULL AND recovered IS NOT NULL AND tests IS NOT NULL AND new_positive IS NOT NULL
),
daily AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY area_code, d ORDER BY ts DESC, new_positive DESC) AS k
    FROM valid)
  WHERE k = 1
)
SELECT area_code, CAST(year(d + CAST(6 - dayofweek(d) AS INTEGER)) AS INTEGER) AS week_year,
       CAST((dayofyear(d + CAST(6 - dayofweek(d) AS INTEGER)) + 6) // 7 AS INTEGER) AS week, CAST(count(*) AS INTEGER) AS n_days,
       CAST(min(new_positive) AS BIGINT) AS min_new, CAST(max(new_positive) AS BIGINT) AS max_new,
       avg(new_positive) AS avg_new, stddev_pop(new_positive) AS std_new
FROM daily GROUP BY ALL
