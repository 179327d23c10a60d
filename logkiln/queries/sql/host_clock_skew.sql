WITH offsets AS (
    SELECT e.day, coalesce(nullif(regexp_extract(e.source_file, '/\d{4}-\d\d-\d\d/([^/]+)/', 1), ''),
                           string_split(e.source_file, '/')[-2]) AS host,
           first(epoch_us(e.event_time) - epoch_us(r.event_time)
                 ORDER BY abs(epoch_us(e.event_time) - epoch_us(r.event_time)), r.event_time) AS micros
    FROM timed_events e
    LEFT JOIN timed_requests r
        ON r.ip = e.ip AND r.path = e.endpoint
        AND r.event_time BETWEEN e.event_time - INTERVAL 60 SECONDS AND e.event_time + INTERVAL 60 SECONDS
    GROUP BY e.day, e.source_file, e.pos
),
medians AS (
    SELECT day, host, count(*) AS events, count(micros) AS matched,
           list(micros ORDER BY micros NULLS LAST)[(count(micros) + 1) // 2] AS median_offset_micros
    FROM offsets
    GROUP BY GROUPING SETS ((day, host), (day))
)
SELECT h.*, h.median_offset_micros - d.median_offset_micros AS skew_micros
FROM medians h JOIN medians d ON d.day = h.day AND d.host IS NULL AND h.host IS NOT NULL
