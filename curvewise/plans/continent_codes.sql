SELECT country, continent,
       CASE continent WHEN 'Europe' THEN 'EUROPE' WHEN 'Americas' THEN 'AMERICAS'
                      WHEN 'Africa' THEN 'AFRICA' WHEN 'Asia' THEN 'ASIA'
                      WHEN 'Oceania' THEN 'OCEANIA' ELSE 'ANTARCTICA' END AS continent_code
FROM country_continents
