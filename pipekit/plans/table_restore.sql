-- The profile table restored to version 0: the profiles as loaded.
SELECT * FROM user_profiles
