WITH dated AS (
  SELECT *, CAST(try_strptime(split_part(report_time, 'T', 1), '%Y-%m-%d') AS DATE) AS date
  FROM area_reports
  WHERE regexp_full_match(split_part(report_time, 'T', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
long AS (
  UNPIVOT (SELECT area_code, date, report_time, hospitalized_with_symptoms, home_isolation, new_positive, positive_change, people_tested, total_hospitalized, intensive_care, total_positive, recovered, deaths, total_cases, tests FROM dated WHERE date IS NOT NULL)
  ON hospitalized_with_symptoms, home_isolation, new_positive, positive_change, people_tested, total_hospitalized, intensive_care, total_positive, recovered, deaths, total_cases, tests INTO NAME counter VALUE v
),
latest AS (
  SELECT area_code, date, counter, v FROM long
  QUALIFY row_number() OVER (PARTITION BY area_code, date, counter ORDER BY report_time DESC, v DESC) = 1
),
wide AS (
  SELECT area_code, date,
         CAST(max(v) FILTER (counter = 'hospitalized_with_symptoms') AS BIGINT) AS hospitalized_with_symptoms,
         CAST(max(v) FILTER (counter = 'home_isolation') AS BIGINT) AS home_isolation,
         CAST(max(v) FILTER (counter = 'new_positive') AS BIGINT) AS new_positive,
         CAST(max(v) FILTER (counter = 'positive_change') AS BIGINT) AS positive_change,
         CAST(max(v) FILTER (counter = 'people_tested') AS BIGINT) AS people_tested,
         CAST(max(v) FILTER (counter = 'total_hospitalized') AS BIGINT) AS total_hospitalized,
         CAST(max(v) FILTER (counter = 'intensive_care') AS BIGINT) AS intensive_care,
         CAST(max(v) FILTER (counter = 'total_positive') AS BIGINT) AS total_positive,
         CAST(max(v) FILTER (counter = 'recovered') AS BIGINT) AS recovered,
         CAST(max(v) FILTER (counter = 'deaths') AS BIGINT) AS deaths,
         CAST(max(v) FILTER (counter = 'total_cases') AS BIGINT) AS total_cases,
         CAST(max(v) FILTER (counter = 'tests') AS BIGINT) AS tests
  FROM latest GROUP BY ALL
),
tested AS (
  SELECT t.area_code, t.date, 'hospital' AS rule, t.total_hospitalized AS reported, t.hospitalized_with_symptoms + t.intensive_care AS expected, t.total_hospitalized <> t.hospitalized_with_symptoms + t.intensive_care AS broken
  FROM wide t LEFT JOIN wide y ON y.area_code = t.area_code AND y.date = t.date - 1
  UNION ALL
  SELECT t.area_code, t.date, 'positive' AS rule, t.total_positive AS reported, t.total_hospitalized + t.home_isolation AS expected, t.total_positive <> t.total_hospitalized + t.home_isolation AS broken
  FROM wide t LEFT JOIN wide y ON y.area_code = t.area_code AND y.date = t.date - 1
  UNION ALL
  SELECT t.area_code, t.date, 'cases' AS rule, t.total_cases AS reported, t.total_positive + t.recovered + t.deaths AS expected, t.total_cases <> t.total_positive + t.recovered + t.deaths AS broken
  FROM wide t LEFT JOIN wide y ON y.area_code = t.area_code AND y.date = t.date - 1
  UNION ALL
  SELECT t.area_code, t.date, 'new' AS rule, t.new_positive AS reported, t.total_cases - y.total_cases AS expected, t.new_positive <> t.total_cases - y.total_cases AS broken
  FROM wide t LEFT JOIN wide y ON y.area_code = t.area_code AND y.date = t.date - 1
  UNION ALL
  SELECT t.area_code, t.date, 'change' AS rule, t.positive_change AS reported, t.total_positive - y.total_positive AS expected, t.positive_change <> t.total_positive - y.total_positive AS broken
  FROM wide t LEFT JOIN wide y ON y.area_code = t.area_code AND y.date = t.date - 1
  UNION ALL
  SELECT t.area_code, t.date, 'recovered_fall', t.recovered, y.recovered, t.recovered < y.recovered
  FROM wide t JOIN wide y ON y.area_code = t.area_code AND y.date = t.date - 1
  UNION ALL
  SELECT t.area_code, t.date, 'deaths_fall', t.deaths, y.deaths, t.deaths < y.deaths
  FROM wide t JOIN wide y ON y.area_code = t.area_code AND y.date = t.date - 1
  UNION ALL
  SELECT t.area_code, t.date, 'cases_fall', t.total_cases, y.total_cases, t.total_cases < y.total_cases
  FROM wide t JOIN wide y ON y.area_code = t.area_code AND y.date = t.date - 1
  UNION ALL
  SELECT t.area_code, t.date, 'tests_fall', t.tests, y.tests, t.tests < y.tests
  FROM wide t JOIN wide y ON y.area_code = t.area_code AND y.date = t.date - 1
  UNION ALL
  SELECT t.area_code, t.date, 'people_fall', t.people_tested, y.people_tested, t.people_tested < y.people_tested
  FROM wide t JOIN wide y ON y.area_code = t.area_code AND y.date = t.date - 1
)
SELECT area_code, date, rule, reported, expected FROM tested WHERE broken
