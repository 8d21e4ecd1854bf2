-- Every profile change flagged when its (user_id, batch_id) group holds more than one row.
SELECT change_id, batch_id, user_id, full_name, email, country_code, tier, source, changed_at,
       count(*) OVER (PARTITION BY user_id, batch_id) > 1 AS is_duplicate
FROM profile_updates
