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
fit AS (
  SELECT rid, any_value(province) AS province, any_value(country) AS country,
         any_value(entity) AS entity,
         count(*) AS n, sum(pos) AS sx, sum(increment) AS sy, sum(pos * pos) AS sxx,
         sum(CAST(pos AS HUGEINT) * increment) AS sxy,
         sum(CAST(increment AS HUGEINT) * increment) AS syy
  FROM increments GROUP BY rid
),
ranked AS (
  SELECT rid, entity FROM fit
  ORDER BY CAST(n * sxy - sx * sy AS DOUBLE) / NULLIF(CAST(n * sxx - sx * sx AS DOUBLE), 0) DESC, entity, province NULLS FIRST, country
  LIMIT 100
),
lookup AS (SELECT country, continent FROM country_continents),
daily AS (
  SELECT l.continent, i.date, sum(i.increment) AS cases
  FROM increments i JOIN ranked r USING (rid) JOIN lookup l ON l.country = r.entity
  GROUP BY l.continent, i.date
),
weekly AS (
  SELECT continent, CAST(year(date + CAST(6 - dayofweek(date) AS INTEGER)) AS INTEGER) AS week_year,
       CAST((dayofyear(date + CAST(6 - dayofweek(date) AS INTEGER)) + 6) // 7 AS INTEGER) AS week, cases FROM daily
),
sums AS (
  SELECT continent, week_year, week, count(*) AS n, sum(cases) AS total,
         min(cases) AS min_cases, max(cases) AS max_cases
  FROM weekly GROUP BY ALL
),
withmean AS (
  SELECT *, floor(CAST(total AS DOUBLE) / n) AS m FROM sums
)
SELECT w.continent, w.week_year, w.week, CAST(min_cases AS BIGINT) AS min_cases,
       CAST(max_cases AS BIGINT) AS max_cases, any_value(m) AS avg_cases,
       sqrt(avg((cases - m) * (cases - m))) AS std_cases
FROM weekly w JOIN withmean s USING (continent, week_year, week)
GROUP BY w.continent, w.week_year, w.week, min_cases, max_cases
