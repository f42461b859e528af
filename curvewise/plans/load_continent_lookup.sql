SELECT country, continent FROM country_continents
