SELECT population, city_name, state FROM city
