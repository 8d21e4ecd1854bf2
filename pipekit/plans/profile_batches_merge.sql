-- Profiles after applying every change batch in order: the last applied change per user wins.
WITH s AS (
  SELECT user_id, full_name, email, country_code, tier, changed_at AS updated_at FROM profile_updates
  WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id
          ORDER BY batch_id DESC NULLS LAST, changed_at DESC NULLS LAST, change_id DESC NULLS LAST) = 1
)
SELECT t.user_id,
       CASE WHEN s.user_id IS NOT NULL THEN s.full_name ELSE t.full_name END AS full_name,
       CASE WHEN s.user_id IS NOT NULL THEN s.email ELSE t.email END AS email,
       CASE WHEN s.user_id IS NOT NULL THEN s.country_code ELSE t.country_code END AS country_code,
       CASE WHEN s.user_id IS NOT NULL THEN s.tier ELSE t.tier END AS tier,
       t.signup_ts,
       CASE WHEN s.user_id IS NOT NULL THEN s.updated_at ELSE t.updated_at END AS updated_at,
       t.is_active, t.lifetime_value
FROM user_profiles t LEFT JOIN s ON s.user_id = t.user_id
UNION ALL
SELECT s.user_id, s.full_name, s.email, s.country_code, s.tier, NULL::TIMESTAMPTZ, s.updated_at, NULL::BOOLEAN, NULL::DOUBLE
FROM s WHERE NOT EXISTS (SELECT 1 FROM user_profiles p WHERE p.user_id = s.user_id)
