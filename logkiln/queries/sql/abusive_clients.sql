SELECT ip, day, count(*) AS requests, count(*) FILTER (status = '404') AS not_found,
       count(DISTINCT path) FILTER (status = '404') AS missing_paths,
       count(*) FILTER (status IN ('401', '403')) AS denied,
       missing_paths >= 10 AND 2 * not_found >= count(*) AS scanning,
       denied >= 10 AND 2 * denied >= count(*) AS guessing
FROM timed_requests
GROUP BY ip, day
HAVING scanning OR guessing
