SELECT to_timestamp(floor(epoch(event_time) / 300) * 300) AS window_start, status[1] || 'xx' AS status_class,
       count(*) AS requests, coalesce(sum(size), 0)::BIGINT AS bytes,
       avg(response_time) AS mean_response_time, max(response_time) AS max_response_time
FROM timed_requests
GROUP BY ALL
