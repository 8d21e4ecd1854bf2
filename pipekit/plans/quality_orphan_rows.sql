-- Profile changes whose user_id matches no profile, NULL user_id included.
SELECT c.* FROM profile_updates c
WHERE NOT EXISTS (SELECT 1 FROM user_profiles p WHERE p.user_id = c.user_id)
