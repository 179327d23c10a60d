-- The daily totals of a backfill. The table found_records has the source_file, pos, line, record_type and day of
-- every timed record in the store, as its content alone shows it.
SELECT day, record_type, count(*) FILTER (is_reported) AS reported,
       count(*) FILTER (is_reported AND NOT is_kept) AS duplicates,
       count(*) FILTER (is_kept AND NOT is_reported) AS restored, count(*) FILTER (is_kept) AS corrected
FROM (SELECT *, source_file = first(source_file) OVER (PARTITION BY line ORDER BY NOT is_reported, source_file) AS is_kept
      FROM (SELECT f.*, r.pos IS NOT NULL AND o.outcome IS NOT DISTINCT FROM 'processed' AS is_reported
            FROM found_records f
            LEFT JOIN records r USING (source_file, pos)
            LEFT JOIN file_outcomes o USING (source_file)))
GROUP BY ALL
