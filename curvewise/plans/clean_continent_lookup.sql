SELECT DISTINCT regexp_replace(country, '^\s+|\s+$', '', 'g') AS country, continent FROM country_continents
