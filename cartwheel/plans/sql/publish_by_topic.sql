SELECT topic, count(*) AS messages FROM ${publish_activity} GROUP BY topic
