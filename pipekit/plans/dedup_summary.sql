-- Number of duplicate id groups, rows in them, and rows a keep-one deduplication removes.
SELECT count(*)::BIGINT AS duplicate_groups,
       sum(n)::BIGINT AS duplicate_rows,
       (sum(n) - count(*))::BIGINT AS excess_rows
FROM (SELECT id, count(*) AS n FROM landing_records GROUP BY id HAVING count(*) >= 2)
