-- Compacted event table: content unchanged.
SELECT * FROM user_events
