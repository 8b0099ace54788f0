SELECT topic, partition, "offset", TRY(decode(value)) AS message FROM topic_log
