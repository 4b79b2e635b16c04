SELECT DISTINCT state FROM city WHERE state IS NOT NULL
