-- Every event with its validity flag (unknown counts as bad).
SELECT *, coalesce(user_id IS NOT NULL AND event_type IS NOT NULL AND "timestamp" IS NOT NULL
                   AND event_value BETWEEN 1 AND 100, false) AS is_good
FROM user_events
