WITH typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(report_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(report_time, '%Y-%m-%dT%H:%M:%S') END AS ts
  FROM area_reports
)
SELECT area_code, ts AS report_time, CAST(ts AS DATE) AS report_date,
       hospitalized_with_symptoms, intensive_care, total_hospitalized, home_isolation,
       total_positive, positive_change, new_positive, recovered, deaths, total_cases, tests,
       people_tested, notes_local, notes_en
FROM typed WHERE ts IS NOT NULL AND recovered IS NOT NULL AND tests IS NOT NULL
