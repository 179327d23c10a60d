SELECT coalesce(d, '*') AS day, coalesce(m, '*') AS method, coalesce(s, '*') AS status_class,
       count(*) AS requests, count(DISTINCT ip) AS clients, avg(response_time) AS mean_response_time
FROM (SELECT coalesce(day::VARCHAR, 'untimed') AS d, method AS m, status[1] || 'xx' AS s, ip, response_time
      FROM requests)
GROUP BY CUBE (d, m, s)
HAVING count(*) > 0
