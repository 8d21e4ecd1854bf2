-- Events of UTC date 2026-11-05 on platform 'web' (exact), four columns.
SELECT event_id, user_id, event_type, event_value
FROM user_events
WHERE CAST(timezone('UTC', "timestamp") AS DATE) = DATE '2026-11-05' AND platform = 'web'
