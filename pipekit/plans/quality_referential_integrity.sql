-- Event rows whose user_id matches no profile (NULL never matches).
SELECT count(*)::BIGINT AS orphans,
       count(*) FILTER (WHERE e.user_id IS NULL)::BIGINT AS null_keys,
       count(DISTINCT e.user_id)::BIGINT AS distinct_orphan_keys
FROM user_events e
WHERE NOT EXISTS (SELECT 1 FROM user_profiles p WHERE p.user_id = e.user_id)
