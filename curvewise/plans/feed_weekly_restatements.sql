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
  SELECT province, country, record_id, date, cumulative, published_at,
         date + CAST(6 - dayofweek(date) AS INTEGER) AS saturday
  FROM parsed WHERE date IS NOT NULL AND cumulative IS NOT NULL
),
now_ AS (
  SELECT DISTINCT ON (province, country, saturday) province, country, saturday, cumulative AS total_now
  FROM clean ORDER BY date DESC, published_at DESC, record_id DESC
),
close_ AS (
  SELECT DISTINCT ON (province, country, saturday) province, country, saturday, cumulative AS total_at_close
  FROM clean WHERE CAST(published_at AS DATE) <= saturday
  ORDER BY date DESC, published_at DESC, record_id DESC
)
SELECT n.province, n.country, CAST(year(n.saturday) AS INTEGER) AS week_year,
       CAST((dayofyear(n.saturday) + 6) // 7 AS INTEGER) AS week,
       total_at_close, total_now, total_now - total_at_close AS difference
FROM now_ n
LEFT JOIN close_ c ON n.saturday = c.saturday AND n.country IS NOT DISTINCT FROM c.country
                  AND n.province IS NOT DISTINCT FROM c.province
WHERE total_now IS DISTINCT FROM total_at_close
