SELECT population FROM city WHERE city_name = 'Lopelgan' AND state = 'AL'
