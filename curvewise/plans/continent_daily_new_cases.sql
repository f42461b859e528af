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
daily AS (
  SELECT l.continent, i.date, sum(i.increment) AS cases, count(*) AS places
  FROM increments i JOIN country_continents l ON l.country = regexp_replace(i.country, ',', '', 'g')
  GROUP BY l.continent, i.date
)
SELECT continent, date, CAST(cases AS BIGINT) AS cases, CAST(places AS BIGINT) AS places FROM daily
