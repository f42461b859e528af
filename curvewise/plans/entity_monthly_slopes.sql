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
entity_daily AS (
  SELECT entity, date, sum(increment) AS cases FROM increments
  WHERE date > (SELECT min(date) FROM matrix)
  GROUP BY entity, date
),
monthly AS (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, entity,
         count(*) AS n,
         sum(CAST(date - min_date AS BIGINT)) AS sx, sum(cases) AS sy,
         sum(CAST(date - min_date AS BIGINT) * CAST(date - min_date AS BIGINT)) AS sxx,
         sum(CAST(date - min_date AS HUGEINT) * cases) AS sxy
  FROM (SELECT *, min(date) OVER (PARTITION BY entity, year(date), month(date)) AS min_date
        FROM entity_daily)
  GROUP BY ALL
),
slopes AS (
  SELECT year, month, entity, CAST(n AS INTEGER) AS n_days,
         CASE WHEN n < 2 THEN NULL ELSE CAST(n * sxy - sx * sy AS DOUBLE) / NULLIF(CAST(n * sxx - sx * sx AS DOUBLE), 0) END AS slope
  FROM monthly
),
top50 AS (
  SELECT * FROM (
    SELECT year, month, entity, slope,
           CAST(row_number() OVER (PARTITION BY year, month ORDER BY slope DESC, entity) AS INTEGER) AS rank
    FROM slopes WHERE slope IS NOT NULL)
  WHERE rank <= 50
)
SELECT year, month, entity, n_days, slope FROM slopes
