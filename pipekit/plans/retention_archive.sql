-- Date partitions after archiving everything before 2026-11-09 (NULL dates stay active).
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date,
       CASE WHEN CAST(timezone('UTC', "timestamp") AS DATE) < DATE '2026-11-09' THEN 'archive' ELSE 'active' END AS zone,
       count(*)::BIGINT AS "rows"
FROM user_events
GROUP BY ALL
