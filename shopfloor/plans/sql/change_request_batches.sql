SELECT form AS batch, seq, date, name, city, state, population
FROM change_requests WHERE form IN ('holiday', 'population')
