-- Lines are compared in hexadecimal, with a space after each byte.
WITH contents AS (
    SELECT source_file, NULL::BIGINT AS upload_id, modified_at AS stored_at,
           encode(coalesce(string_agg(line, chr(10) ORDER BY pos), '')) AS content
    FROM log_files LEFT JOIN log_lines USING (source_file)
    GROUP BY source_file, modified_at
    UNION ALL
    SELECT source_file, upload_id, uploaded_at, file_content FROM log_uploads WHERE file_content IS NOT NULL
),
versions AS (
    SELECT *, row_number() OVER by_age AS version_no, lead(stored_at) OVER by_age AS replaced_at,
           lag(own, 1, []) OVER by_age AS earlier
    FROM (SELECT *, [piece FOR piece IN string_split(regexp_replace(hex(content), '(..)', '\1 ', 'g'), '0A ')
                     IF piece <> ''] AS own
          FROM contents)
    WINDOW by_age AS (PARTITION BY source_file ORDER BY upload_id IS NOT NULL, stored_at, upload_id)
),
added AS (
    SELECT source_file, version_no, count(*) AS n
    FROM (SELECT source_file, version_no, unnest(own) FROM versions
          EXCEPT ALL SELECT source_file, version_no, unnest(earlier) FROM versions)
    GROUP BY ALL
)
SELECT source_file, version_no, upload_id, stored_at, replaced_at, len(own) AS lines,
       CASE WHEN version_no = 1 THEN 'first' WHEN own = earlier THEN 'unchanged' WHEN lines = 0 THEN 'emptied'
            WHEN own[:len(earlier)] = earlier THEN 'appended' ELSE 'rewritten' END AS change,
       coalesce(n, 0) AS added_lines, len(earlier) + added_lines - lines AS lost_lines
FROM versions LEFT JOIN added USING (source_file, version_no)
