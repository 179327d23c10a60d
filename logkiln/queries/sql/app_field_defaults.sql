SELECT source_file, pos, level, action, duration_ms,
       NOT list_contains(names, 'level') AS level_defaulted,
       NOT list_contains(names, 'action') AS action_defaulted,
       NOT list_contains(names, 'duration_ms') AS duration_ms_defaulted
FROM events
