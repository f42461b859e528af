WITH records AS (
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
)
SELECT record_id, province, country, entity, date, cumulative, published_at FROM clean
