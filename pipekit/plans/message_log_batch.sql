-- Messages of clickstream.events from each partition's offset midpoint to the end.
WITH b AS (
  SELECT topic, "partition", min("offset") AS lo, max("offset") AS hi
  FROM topic_messages WHERE topic = 'clickstream.events' GROUP BY ALL
)
SELECT m.* FROM topic_messages m JOIN b USING (topic, "partition")
WHERE m."offset" >= b.lo + (b.hi - b.lo) // 2
