-- Users whose traits at least 10 users share, first by country and then, among the others, by sales region.
WITH users AS (
  SELECT sha256('export-1' || user_id) AS user_key, coalesce(c.country_code, 'UNKNOWN') AS country_code,
         coalesce(sales_region, 'UNKNOWN') AS sales_region, tier, year(signup_ts::TIMESTAMP)::INT AS signup_year, is_active
  FROM user_profiles p LEFT JOIN countries c ON upper(trim(p.country_code)) = c.country_code),
counted AS (SELECT *, count(*) OVER (PARTITION BY country_code, tier, signup_year) AS n FROM users),
others AS (SELECT *, count(*) OVER (PARTITION BY sales_region, tier, signup_year) AS m FROM counted WHERE n < 10)
SELECT user_key, country_code, sales_region, tier, signup_year, is_active FROM counted WHERE n >= 10
UNION ALL SELECT user_key, NULL, sales_region, tier, signup_year, is_active FROM others WHERE m >= 10
