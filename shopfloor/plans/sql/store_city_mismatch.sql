SELECT s.store_number, s.city_name, s.state,
       EXISTS (SELECT 1 FROM city c WHERE lower(trim(c.city_name)) = lower(trim(s.city_name))
                                      AND lower(trim(c.state)) = lower(trim(s.state))) AS near_match
FROM store s
WHERE NOT EXISTS (SELECT 1 FROM city c WHERE c.city_name = s.city_name AND c.state = s.state)
