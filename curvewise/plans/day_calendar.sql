WITH raw AS (
  SELECT row_number() OVER () AS rid, * FROM place_totals
),
cells AS (
  FROM raw UNPIVOT INCLUDE NULLS (cumulative FOR day_label IN (COLUMNS('^day_')))
),
bad AS (
  SELECT rid FROM cells GROUP BY rid
  HAVING count(cumulative) < count(*)
      OR bool_or(country IS NULL)
      OR bool_or(province IS NOT DISTINCT FROM 'province' AND country IS NOT DISTINCT FROM 'country')
),
matrix AS (
  SELECT rid, province, country,
         regexp_replace(CASE WHEN province IS NOT NULL AND province <> '' THEN province ELSE country END,
                        ',', '', 'g') AS entity,
         CAST(strptime(substr(day_label, 5), '%Y_%m_%d') AS DATE) AS date,
         cumulative
  FROM cells WHERE rid NOT IN (SELECT rid FROM bad)
),
increments AS (
  SELECT rid, province, country, entity, date,
         CASE WHEN lag(cumulative) OVER w IS NULL THEN cumulative
              ELSE greatest(cumulative - lag(cumulative) OVER w, 0) END AS increment,
         row_number() OVER w - 1 AS pos
  FROM matrix WINDOW w AS (PARTITION BY rid ORDER BY date)
),
labels AS (
  SELECT DISTINCT day_label, CAST(strptime(substr(day_label, 5), '%Y_%m_%d') AS DATE) AS date FROM cells
  UNION ALL
  SELECT day_label,
         CASE WHEN regexp_full_match(day_label, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')
              THEN CAST(try_strptime('20' || split_part(day_label, '/', 3) || '-' ||
                                     lpad(split_part(day_label, '/', 1), 2, '0') || '-' ||
                                     lpad(split_part(day_label, '/', 2), 2, '0'), '%Y-%m-%d') AS DATE)
         END AS date
  FROM (SELECT DISTINCT report_date AS day_label FROM count_feed)
)
SELECT day_label, date, CAST(year(date + CAST(6 - dayofweek(date) AS INTEGER)) AS INTEGER) AS week_year,
       CAST((dayofyear(date + CAST(6 - dayofweek(date) AS INTEGER)) + 6) // 7 AS INTEGER) AS week,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month
FROM labels
