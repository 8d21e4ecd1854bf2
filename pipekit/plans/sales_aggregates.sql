-- Daily sales by region and tier at the time of purchase, and currency.
WITH history AS (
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
  FROM marked WHERE NOT repeats WINDOW w AS (PARTITION BY user_id ORDER BY valid_from)),
latest AS (
  SELECT *, properties['amount'] AS amount, properties['currency'] AS currency FROM user_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY "timestamp" DESC NULLS LAST, user_id DESC NULLS LAST, event_type DESC NULLS LAST,
    properties['amount'] DESC NULLS LAST, properties['currency'] DESC NULLS LAST) = 1),
sold AS (
  SELECT * FROM latest WHERE "timestamp" IS NOT NULL AND lower(regexp_replace(event_type, '^[\s\x{200B}]+|[\s\x{200B}]+$', '', 'g')) = 'purchase')
SELECT s."timestamp"::TIMESTAMP::DATE AS date, coalesce(c.sales_region, 'UNKNOWN') AS sales_region, coalesce(nullif(h.tier, ''), 'UNKNOWN') AS tier,
       coalesce(nullif(upper(trim(s.currency)), ''), 'UNKNOWN') AS currency, count(*) AS orders, count(DISTINCT s.user_id) AS buyers,
       sum(CASE WHEN regexp_full_match(amount, '[+-]?[0-9]+(\.[0-9]+)?') THEN amount::DECIMAL(18, 4) END)::DOUBLE AS revenue
FROM sold s LEFT JOIN history h ON s.user_id = h.user_id AND s."timestamp" >= h.valid_from AND (h.valid_to IS NULL OR s."timestamp" < h.valid_to)
LEFT JOIN countries c ON upper(trim(h.country_code)) = c.country_code
GROUP BY ALL
