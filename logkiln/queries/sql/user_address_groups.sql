WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT user_id, ip FROM events WHERE user_id IS NOT NULL AND ip IS NOT NULL
), labels (user_id, group_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM links
    UNION ALL
    SELECT user_id, min(offer)
    FROM (SELECT ip, min(group_id) AS offer FROM labels JOIN links USING (user_id) GROUP BY ip)
    JOIN links USING (ip)
    JOIN recurring.labels known USING (user_id)
    WHERE offer < known.group_id
    GROUP BY user_id
), sizes AS (
    SELECT group_id, count(DISTINCT user_id) AS group_users, count(DISTINCT ip) AS group_addresses
    FROM labels JOIN links USING (user_id)
    GROUP BY group_id
)
SELECT user_id, group_id, group_users, group_addresses FROM labels JOIN sizes USING (group_id)
