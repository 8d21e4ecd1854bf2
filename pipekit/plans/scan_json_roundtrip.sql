-- Landing records read back from JSON lines: equal to the table.
SELECT * FROM landing_records
