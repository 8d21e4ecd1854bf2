-- Landing record ids held by at least two rows, largest group first.
SELECT id, count(*)::BIGINT AS duplicate_count
FROM landing_records
GROUP BY id
HAVING count(*) >= 2
ORDER BY duplicate_count DESC, id ASC NULLS LAST
