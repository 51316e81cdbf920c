SELECT ent_id,
       (row_number() OVER (PARTITION BY ent_id ORDER BY sum(mult * points) DESC, el_id))::INTEGER
           AS place,
       el_id, web_name, sum(mult * points)::BIGINT AS points_earned, count(*) AS starts,
       count(*) FILTER (mult >= 2) AS captaincies
FROM picks LEFT JOIN players ON id = el_id
WHERE mult > 0 GROUP BY ent_id, el_id, web_name
QUALIFY place <= 3
