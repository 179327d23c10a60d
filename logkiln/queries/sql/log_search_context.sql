SELECT source_file, pos, line, regexp_matches(line, '(?i)gatewaytimeout|/pay/done') AS is_hit
FROM log_lines
WHERE source_file LIKE 'logs/%.log'
QUALIFY bool_or(is_hit) OVER (PARTITION BY source_file ORDER BY pos ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
