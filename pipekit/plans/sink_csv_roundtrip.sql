-- Profiles read back from CSV: equal to the table.
SELECT * FROM user_profiles
