-- Versions of every profile with the period each was valid.
WITH states AS (
  SELECT user_id, full_name, email, country_code, tier, updated_at AS valid_from, NULL AS batch_id, NULL AS change_id FROM user_profiles
  UNION ALL
  SELECT user_id, full_name, email, country_code, tier, changed_at, batch_id, change_id FROM profile_updates
  WHERE user_id IS NOT NULL AND changed_at IS NOT NULL),
one_each AS (
  SELECT * FROM states QUALIFY row_number() OVER (PARTITION BY user_id, valid_from
    ORDER BY batch_id DESC NULLS LAST, change_id DESC NULLS LAST, full_name, email, country_code, tier) = 1),
marked AS (
  SELECT *, lag(user_id) OVER w IS NOT NULL AND full_name IS NOT DISTINCT FROM lag(full_name) OVER w AND email IS NOT DISTINCT FROM lag(email) OVER w
    AND country_code IS NOT DISTINCT FROM lag(country_code) OVER w AND tier IS NOT DISTINCT FROM lag(tier) OVER w AS repeats
  FROM one_each WINDOW w AS (PARTITION BY user_id ORDER BY valid_from))
SELECT user_id, full_name, email, country_code, tier, valid_from, lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM marked WHERE NOT repeats WINDOW w AS (PARTITION BY user_id ORDER BY valid_from)
