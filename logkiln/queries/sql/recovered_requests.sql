SELECT source_file, pos, m.client, try_strptime(m.time_text, '%d/%b/%Y:%H:%M:%S %z') AS event_time, m.method, m.url,
       m.status, try_cast(m.size AS BIGINT) AS size, try_cast(m.seconds AS DOUBLE) AS response_time
FROM (SELECT source_file, pos, regexp_extract(
          ltrim(line, ' ' || chr(9)),
          '^([^ \t]+) [^ ]+ [^ ]+ \[([^\]]+)\] "([A-Za-z]+) ([^ "]+)[^"]*" (\d+) (\d+|-)'
              || '(?: "[^"]*" "[^"]*" rt=([\d.]+))?',
          ['client', 'time_text', 'method', 'url', 'status', 'size', 'seconds']) AS m
      FROM judged_lines
      WHERE upload_id IS NULL AND log_type = 'access' AND verdict = 'dropped')
WHERE m.client <> ''
