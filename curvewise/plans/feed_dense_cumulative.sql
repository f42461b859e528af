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
base AS (
  SELECT province, country, date, max(cumulative) AS cumulative FROM matrix
  GROUP BY province, country, date
),
merged AS (
  SELECT coalesce(f.province, b.province) AS province, coalesce(f.country, b.country) AS country,
         coalesce(f.date, b.date) AS date,
         CASE WHEN f.date IS NOT NULL THEN f.cumulative ELSE b.cumulative END AS cumulative,
         CASE WHEN f.date IS NOT NULL THEN 'feed' ELSE 'matrix' END AS source
  FROM base b FULL OUTER JOIN latest f
    ON b.province IS NOT DISTINCT FROM f.province AND b.country = f.country AND b.date = f.date
),
bounds AS (
  SELECT province, country, min(date) AS first_date FROM merged GROUP BY province, country
),
grid AS (
  SELECT b.province, b.country, CAST(g.d AS DATE) AS date
  FROM bounds b, LATERAL generate_series(b.first_date, (SELECT max(date) FROM merged), INTERVAL 1 DAY) g(d)
)
SELECT g.province, g.country, g.date,
       (SELECT m.cumulative FROM merged m
        WHERE m.province IS NOT DISTINCT FROM g.province AND m.country = g.country AND m.date <= g.date
        ORDER BY m.date DESC LIMIT 1) AS cumulative,
       NOT EXISTS (SELECT 1 FROM merged m WHERE m.province IS NOT DISTINCT FROM g.province
                   AND m.country = g.country AND m.date = g.date) AS filled
FROM grid g
