-- The parsed logs, in DuckDB's SQL. The other files in this folder are queries over these tables.
WITH file_keys AS (
    SELECT source_file,
           starts_with(source_file, 'logs/') AND ends_with(source_file, '.log') AS selected,
           CASE WHEN contains(lower(source_file), 'access') THEN 'access'
                WHEN contains(lower(source_file), 'app') THEN 'app'
                ELSE 'unknown' END AS log_type
    FROM (SELECT source_file FROM log_files
          UNION SELECT source_file FROM log_lines
          UNION SELECT source_file FROM log_uploads)
),
uploads AS (
    SELECT upload_id, source_file, uploaded_at, log_type, file_content IS NULL AS unreadable,
           regexp_replace(try(decode(file_content)),
                          '^[\t-\r\x1c-\x1f\x{85}\p{Z}]+|[\t-\r\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS text
    FROM log_uploads JOIN file_keys USING (source_file)
    WHERE selected
),
upload_lines AS (
    SELECT upload_id, source_file, generate_subscripts(pieces, 1) AS pos, unnest(pieces) AS line
    FROM (SELECT *, string_split(text, chr(10)) AS pieces FROM uploads WHERE text <> '')
),
-- Stored lines have a null upload_id. Every line is read in both formats; its key then picks one.
selected_lines AS (
    SELECT * FROM (SELECT * FROM log_lines UNION ALL BY NAME SELECT * FROM upload_lines)
    JOIN file_keys USING (source_file)
    WHERE selected
),
access_matches AS MATERIALIZED (
    SELECT *, regexp_extract(
        line,
        '^([0-9.]+) - - \[([^\]]+)\] "([\pL\pM\p{Nd}\p{Nl}\p{Pc}]+) ([^\t-\r\x{85}\p{Z}]+) [^"]*" '
            || '([0-9]+) ([0-9]+) "([^"]*)" "([^"]*)" rt=([0-9.]+)',
        ['ip', 'time_text', 'method', 'url', 'status', 'size', 'referer', 'agent', 'seconds']) AS m
    FROM selected_lines
),
access_lines AS (
    SELECT upload_id, source_file, pos, line, log_type,
           CASE WHEN m.ip = '' THEN 'dropped'
                WHEN m.seconds LIKE '%.%.%' OR m.seconds = '.' THEN 'bad_response_time'
                ELSE 'counted' END AS verdict,
           m.ip, m.time_text, m.method, m.url, m.status, m.referer, m.agent,
           try_cast(m.size AS BIGINT) AS size,
           try_cast(m.seconds AS DOUBLE) AS response_time,
           try_cast(m.seconds AS DECIMAL(30, 12)) AS exact_latency,
           CASE WHEN regexp_full_match(m.time_text, '\d\d/[A-Z][a-z]{2}/\d{4}(:\d\d){3} [+-][01]\d[0-5]\d')
                THEN try_strptime(m.time_text, '%d/%b/%Y:%H:%M:%S %z') END AS event_time,
           split_part(m.url, '?', 1) AS path,
           m.status[1] IN ('4', '5') AS is_error
    FROM access_matches
),
-- DuckDB accepts trailing commas, NaN and Infinity, so these are looked for outside of strings.
app_values AS (
    SELECT *, CASE WHEN json_valid(line) AND NOT regexp_matches(
                       regexp_replace(line, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
                   THEN json(line) END AS doc
    FROM selected_lines
),
-- Members are searched from the end, so that the last of a repeated one wins.
app_members AS (
    SELECT *, list_reverse(json_keys(doc)) AS names, list_reverse(json_extract(doc, '$.*')) AS members,
           members[list_position(names, 'level')] AS j_level,
           members[list_position(names, 'action')] AS j_action,
           members[list_position(names, 'duration_ms')] AS j_duration,
           members[list_position(names, 'metadata')] AS j_metadata,
           members[list_position(names, 'error')] AS j_error
    FROM app_values
),
app_lines AS (
    SELECT upload_id, source_file, pos, line, log_type, names, members,
           if(j_level IS NULL, 'UNKNOWN', coalesce(j_level ->> '$', 'null')) AS level,
           if(j_action IS NULL, 'unknown', coalesce(j_action ->> '$', 'null')) AS action,
           level = 'ERROR' AND j_error IS NOT NULL AS is_error,
           CASE WHEN doc IS NULL THEN 'dropped'
                WHEN json_type(doc) <> 'OBJECT' THEN 'not_an_object'
                WHEN json_type(j_level) IN ('ARRAY', 'OBJECT') THEN 'bad_group_key'
                WHEN json_type(j_action) IN ('ARRAY', 'OBJECT') THEN 'bad_group_key'
                WHEN json_type(j_duration) IN ('NULL', 'VARCHAR', 'ARRAY', 'OBJECT') THEN 'bad_duration'
                WHEN is_error AND json_type(j_error) <> 'OBJECT' THEN 'bad_error_object'
                ELSE 'counted' END AS verdict,
           coalesce(try_cast(j_duration AS DOUBLE), 0) AS duration_ms,
           try_cast(duration_ms::VARCHAR AS DECIMAL(30, 12)) AS exact_latency,
           members[list_position(names, 'timestamp')] ->> '$' AS time_text,
           CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?')
                THEN try_cast(time_text || '+09:00' AS TIMESTAMPTZ) END AS event_time,
           members[list_position(names, 'user_id')] ->> '$' AS user_id,
           members[list_position(names, 'session_id')] ->> '$' AS session_id,
           members[list_position(names, 'message')] ->> '$' AS message,
           j_metadata ->> '$.ip' AS ip,
           j_metadata ->> '$.endpoint' AS endpoint,
           split_part(endpoint, '?', 1) AS path,
           if(is_error, j_error ->> '$.type', NULL) AS error_type,
           if(is_error, j_error ->> '$.message', NULL) AS error_message
    FROM app_members
),
-- The verdict is counted, dropped, or the reason why the line is fatal.
judged_lines AS MATERIALIZED (
    SELECT *, verdict NOT IN ('counted', 'dropped') AS is_fatal,
           timezone('UTC', event_time)::DATE AS day,
           date_trunc('week', timezone('UTC', event_time))::DATE AS week,
           (event_time, source_file, pos) AS place,
           array_to_string([if(regexp_full_match(part, '[0-9]+'), '{id}', part)
                            FOR part IN string_split(path, '/')], '/') AS route
    FROM (SELECT * FROM access_lines WHERE log_type = 'access'
          UNION ALL BY NAME SELECT * FROM app_lines WHERE log_type = 'app')
),
records AS (SELECT * FROM judged_lines WHERE upload_id IS NULL AND verdict = 'counted'),
requests AS (SELECT *, status[1] = '5' AS failed FROM records WHERE log_type = 'access'),
events AS (SELECT *, level = 'ERROR' AS failed FROM records WHERE log_type = 'app'),
timed_requests AS (SELECT * FROM requests WHERE event_time IS NOT NULL),
timed_events AS (SELECT * FROM events WHERE event_time IS NOT NULL),
visit_requests AS (
    SELECT *, count(*) FILTER (pause IS NULL OR pause > 1800) OVER (PARTITION BY ip ORDER BY place) AS visit
    FROM (SELECT *, epoch(event_time) - lag(epoch(event_time)) OVER (PARTITION BY ip ORDER BY place) AS pause
          FROM timed_requests)
),
-- Means are rounded half to even in integers, from sums in units of 10^-12.
sums AS (
    SELECT upload_id, source_file,
           count(*) FILTER (verdict = 'counted') AS total,
           count(*) FILTER (verdict = 'counted' AND is_error) AS errors,
           count(*) FILTER (verdict = 'dropped') AS dropped_lines,
           count(*) FILTER (is_fatal) AS fatal_lines,
           min(pos) FILTER (is_fatal) AS fatal_pos,
           arg_min(verdict, pos) FILTER (is_fatal) AS reason,
           replace((sum(exact_latency) FILTER (verdict = 'counted'))::VARCHAR, '.', '')::HUGEINT AS units,
           if(log_type = 'access', 1000, 100) AS scale
    FROM judged_lines
    GROUP BY upload_id, source_file, log_type
),
figures AS (
    SELECT *, total::HUGEINT * (1000000000000 // scale) AS step, abs(units) // step AS steps,
           sign(units) * (steps + (2 * (abs(units) % step) + steps % 2 > step)::INT) / scale AS mean
    FROM sums
),
-- The listed log files, and the unlisted ones that have records.
file_figures AS (
    SELECT source_file, log_type, coalesce(total, 0) AS total, coalesce(errors, 0) AS errors, coalesce(mean, 0) AS mean
    FROM log_files
    FULL JOIN (SELECT * FROM figures WHERE upload_id IS NULL AND total > 0) USING (source_file)
    JOIN file_keys USING (source_file)
    WHERE selected
),
file_outcomes AS (
    SELECT l.*, log_type, reason, fatal_pos, f.total AS counted_lines, dropped_lines, fatal_lines,
           timezone('UTC', modified_at)::DATE AS upload_day,
           CASE WHEN NOT selected THEN 'ignored' WHEN log_type = 'unknown' THEN 'skipped'
                WHEN reason IS NOT NULL THEN 'failed' ELSE 'processed' END AS outcome,
           if(outcome = 'processed', coalesce(f.total, 0), NULL) AS total,
           if(outcome = 'processed', coalesce(f.errors, 0), NULL) AS errors,
           if(outcome = 'processed', coalesce(f.mean, 0), NULL) AS mean,
           if(outcome = 'processed', format('processed/{0}/20250410_030405_{0}_summary.json', log_type), NULL)
               AS output_key
    FROM log_files l
    JOIN file_keys USING (source_file)
    LEFT JOIN (SELECT * FROM figures WHERE upload_id IS NULL) f USING (source_file)
),
upload_outcomes AS (
    SELECT upload_id, u.source_file, uploaded_at, log_type,
           CASE WHEN unreadable THEN 'unreadable' WHEN text IS NULL THEN 'invalid_utf8' ELSE reason END AS failure,
           CASE WHEN failure IS NOT NULL THEN 'failed' WHEN log_type = 'unknown' THEN 'skipped'
                ELSE 'processed' END AS outcome,
           if(outcome = 'processed', coalesce(f.total, 0), NULL) AS total,
           if(outcome = 'processed', coalesce(f.errors, 0), NULL) AS errors,
           if(outcome = 'processed', coalesce(f.mean, 0), NULL) AS mean
    FROM uploads u LEFT JOIN figures f USING (upload_id)
),
newest_uploads AS (
    SELECT * FROM upload_outcomes
    WHERE outcome = 'processed'
    QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY uploaded_at DESC, upload_id DESC) = 1
),
manifest AS (
    SELECT message_id, record_no::INT AS record_no, sent_at,
           if(json_type(item, '$.s3.bucket.name') = 'VARCHAR', item ->> '$.s3.bucket.name', NULL) AS bucket,
           if(json_type(item, '$.s3.object.key') = 'VARCHAR', url_decode(regexp_replace(
               replace(replace(item ->> '$.s3.object.key', '+', ' '), '%', '%25'),
               '%25([0-9A-Fa-f]{2})', '%\1', 'g')), NULL) AS source_file
    FROM (SELECT *, generate_subscripts(items, 1) AS record_no, unnest(items) AS item
          FROM (SELECT DISTINCT *, json_extract(if(json_valid(body), body, NULL), '$.Records[*]') AS items
                FROM upload_notifications))
),
notified_alone AS (
    SELECT message_id, record_no, source_file, total, errors, mean,
           CASE WHEN source_file NOT LIKE 'logs/%.log' THEN 'ignored'
                WHEN bucket IS NULL OR outcome IS NULL THEN 'failed' ELSE outcome END AS own_outcome,
           CASE WHEN bucket IS NULL OR source_file IS NULL THEN 'malformed_record'
                WHEN outcome IS NULL THEN 'missing_file' ELSE reason END AS own_reason
    FROM manifest LEFT JOIN file_outcomes USING (source_file)
),
notification_outcomes AS (
    SELECT message_id, record_no, source_file,
           if(own_outcome <> 'ignored' AND record_no > stop, 'abandoned', own_outcome) AS outcome,
           if(outcome = 'failed', own_reason, NULL) AS reason,
           if(outcome = 'processed', total, NULL) AS total,
           if(outcome = 'processed', errors, NULL) AS errors,
           if(outcome = 'processed', mean, NULL) AS mean
    FROM (SELECT *, min(record_no) FILTER (own_outcome = 'failed') OVER (PARTITION BY message_id) AS stop
          FROM notified_alone)
)
