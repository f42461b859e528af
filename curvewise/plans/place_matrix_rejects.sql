WITH raw AS (
  SELECT row_number() OVER () AS rid, * FROM place_totals
),
cells AS (
  FROM raw UNPIVOT INCLUDE NULLS (cumulative FOR day_label IN (COLUMNS('^day_')))
),
per_row AS (
  SELECT rid, any_value(province) AS province, any_value(country) AS country,
         CAST(count(*) - count(cumulative) AS INTEGER) AS null_days
  FROM cells GROUP BY rid
)
SELECT province, country,
       CASE WHEN province IS NOT DISTINCT FROM 'province' AND country IS NOT DISTINCT FROM 'country' THEN 'header'
            WHEN country IS NULL THEN 'null_country'
            ELSE 'null_day' END AS reason,
       null_days
FROM per_row
WHERE (province IS NOT DISTINCT FROM 'province' AND country IS NOT DISTINCT FROM 'country')
   OR country IS NULL OR null_days > 0
