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
c AS (
  SELECT *, CAST(sx AS DOUBLE) / n AS mx, CAST(sy AS DOUBLE) / n AS my FROM fit
),
d AS (
  SELECT c.*,
         sum((i.pos - mx) * (i.pos - mx)) AS cxx,
         sum((i.increment - my) * (i.increment - my)) AS cyy,
         sum((i.pos - mx) * (i.increment - my)) AS cxy
  FROM c JOIN increments i USING (rid)
  GROUP BY ALL
),
e AS (
  SELECT *, cxy / cxx AS slope_, (cyy - cxy * cxy / cxx) / (n - 2) AS s2 FROM d
)
SELECT province, country, entity, slope_ AS slope, my - slope_ * mx AS intercept,
       CASE WHEN cyy = 0 THEN NULL ELSE cxy * cxy / (cxx * cyy) END AS r2,
       sqrt(greatest(s2, 0) / cxx) AS slope_se,
       sqrt(greatest(s2, 0) / n + mx * mx * greatest(s2, 0) / cxx) AS intercept_se
FROM e
