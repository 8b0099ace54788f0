SELECT topic, count(*) AS records FROM topic_log WHERE starts_with(topic, 'item_') GROUP BY topic
