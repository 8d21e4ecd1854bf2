-- Every message of both topics, exactly once.
SELECT * FROM topic_messages WHERE topic IN ('clickstream.events', 'clickstream.retry')
