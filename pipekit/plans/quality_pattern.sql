-- Non-null profile emails the e-mail pattern does not match.
SELECT 'email' AS "column", '^[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}$' AS pattern,
       count(*) FILTER (WHERE email IS NOT NULL
                        AND NOT regexp_matches(email, '^[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}$'))::BIGINT AS mismatches
FROM user_profiles
