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
),records AS (
  SELECT DISTINCT ON (record_id) * FROM count_feed
),
parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(report_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')
              THEN CAST(try_strptime('20' || split_part(report_date, '/', 3) || '-' ||
                                     lpad(split_part(report_date, '/', 1), 2, '0') || '-' ||
                                     lpad(split_part(report_date, '/', 2), 2, '0'), '%Y-%m-%d') AS DATE)
         END AS date
  FROM records
),
clean AS (
  SELECT record_id, province, country,
         regexp_replace(CASE WHEN province IS NOT NULL AND province <> '' THEN province ELSE country END,
                        ',', '', 'g') AS entity,
         date, cumulative, published_at
  FROM parsed WHERE date IS NOT NULL AND cumulative IS NOT NULL
),
latest AS (
  SELECT province, country, date,
         arg_max(entity, (published_at, record_id)) AS entity,
         arg_max(cumulative, (published_at, record_id)) AS cumulative,
         max(published_at) AS published_at,
         CAST(count(*) AS INTEGER) AS versions
  FROM clean GROUP BY province, country, date
),
places AS (SELECT DISTINCT province, country FROM matrix),
rep AS (SELECT province, country, count(*) AS n, max(date) AS last_reported FROM latest GROUP BY ALL),
span AS (SELECT CAST(max(date) - min(date) + 1 AS INTEGER) AS days FROM latest)
SELECT p.province, p.country, CAST(coalesce(r.n, 0) AS INTEGER) AS days_reported,
       CAST(span.days - coalesce(r.n, 0) AS INTEGER) AS days_missing,
       r.last_reported, r.last_reported IS NULL AS silent
FROM places p LEFT JOIN rep r ON p.province IS NOT DISTINCT FROM r.province AND p.country = r.country, span
