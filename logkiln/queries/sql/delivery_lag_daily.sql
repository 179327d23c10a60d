SELECT day, log_type, count(*) AS records, avg(lag) AS mean_lag_seconds, max(lag) AS max_lag_seconds,
       count(*) FILTER (lag > 3600) AS late_records, count(*) FILTER (disorder > 0) AS out_of_order_records,
       max(disorder) AS max_disorder_seconds
FROM (SELECT day, log_type, (epoch_us(modified_at) - epoch_us(event_time)) / 1e6 AS lag,
             (max(epoch_us(event_time)) OVER (PARTITION BY source_file ORDER BY pos) - epoch_us(event_time)) / 1e6
                 AS disorder
      FROM records JOIN log_files USING (source_file)
      WHERE event_time IS NOT NULL)
GROUP BY ALL
