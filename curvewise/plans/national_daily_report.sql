WITH dated AS (
  SELECT *, CAST(try_strptime(split_part(report_time, 'T', 1), '%Y-%m-%d') AS DATE) AS date
  FROM area_reports
  WHERE regexp_full_match(split_part(report_time, 'T', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
long AS (
  UNPIVOT (SELECT area_code, date, report_time, total_hospitalized, intensive_care, total_positive, recovered, deaths, total_cases, tests FROM dated WHERE date IS NOT NULL)
  ON total_hospitalized, intensive_care, total_positive, recovered, deaths, total_cases, tests INTO NAME counter VALUE v
),
latest AS (
  SELECT area_code, date, counter, v FROM long
  QUALIFY row_number() OVER (PARTITION BY area_code, date, counter ORDER BY report_time DESC, v DESC) = 1
),
days AS (
  SELECT date, count(DISTINCT area_code) AS areas_reported FROM dated WHERE date IS NOT NULL GROUP BY date
),
areas AS (SELECT DISTINCT area_code, counter FROM latest),
carried AS (
  SELECT d.date, a.counter, l.v
  FROM days d CROSS JOIN areas a
  ASOF JOIN latest l ON l.area_code = a.area_code AND l.counter = a.counter AND l.date <= d.date
)
SELECT d.date, d.areas_reported,
       CAST(sum(v) FILTER (counter = 'total_hospitalized') AS BIGINT) AS total_hospitalized,
       CAST(sum(v) FILTER (counter = 'intensive_care') AS BIGINT) AS intensive_care,
       CAST(sum(v) FILTER (counter = 'total_positive') AS BIGINT) AS total_positive,
       CAST(sum(v) FILTER (counter = 'recovered') AS BIGINT) AS recovered,
       CAST(sum(v) FILTER (counter = 'deaths') AS BIGINT) AS deaths,
       CAST(sum(v) FILTER (counter = 'total_cases') AS BIGINT) AS total_cases,
       CAST(sum(v) FILTER (counter = 'tests') AS BIGINT) AS tests
FROM days d LEFT JOIN carried USING (date) GROUP BY ALL
