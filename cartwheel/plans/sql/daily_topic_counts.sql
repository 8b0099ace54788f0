SELECT topic, date, count(*) AS row_count FROM ${item_records} GROUP BY ALL
