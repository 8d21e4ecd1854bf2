-- Profiles without the inactive low-value users (unknown condition keeps the row).
SELECT * FROM user_profiles WHERE NOT coalesce(lifetime_value < 1 AND is_active = false, false)
