-- Highest batch per user; ties to latest changed_at, then greatest change_id.
SELECT change_id, batch_id, user_id, full_name, email, country_code, tier, source, changed_at
FROM profile_updates
QUALIFY row_number() OVER (PARTITION BY user_id
        ORDER BY batch_id DESC NULLS LAST, changed_at DESC NULLS LAST, change_id DESC NULLS LAST) = 1
