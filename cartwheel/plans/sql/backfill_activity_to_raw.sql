SELECT topic, ${written_date} AS date, count(*) AS row_count,
    count(TRY_CAST(user_id AS INT)) AS with_user, count(quantity) AS with_quantity,
    count(rating) AS with_rating, count(reason) AS with_reason
FROM ${publish_activity}
GROUP BY ALL
