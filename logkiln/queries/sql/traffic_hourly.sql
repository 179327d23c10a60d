SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS hour, count(*) AS requests,
       count(*) FILTER (status[1] = '4') AS client_errors, count(*) FILTER (failed) AS server_errors,
       count(DISTINCT ip) AS clients, coalesce(sum(size), 0)::BIGINT AS bytes,
       avg(response_time) AS mean_response_time, max(response_time) AS max_response_time
FROM timed_requests
GROUP BY ALL
