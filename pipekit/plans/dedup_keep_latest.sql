-- Most recent row per event_id; ties to greater event_value, then platform ascending.
SELECT event_id, user_id, event_type, event_value, "timestamp", platform, properties
FROM user_events
QUALIFY row_number() OVER (PARTITION BY event_id
        ORDER BY "timestamp" DESC NULLS LAST, event_value DESC NULLS LAST, platform ASC NULLS LAST,
                 user_id ASC NULLS LAST, event_type ASC NULLS LAST) = 1
