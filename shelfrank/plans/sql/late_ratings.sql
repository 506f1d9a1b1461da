-- Per UTC day of arrival: rows received more than 24 hours after being made.
WITH r AS (
    SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day,
           epoch_us(received_at) - epoch_us(rated_at) AS delay
    FROM book_ratings
)
SELECT day, count(*) FILTER (WHERE delay > 86400000000) AS late_rows,
       max(delay) FILTER (WHERE delay > 86400000000) / 3600000000.0 AS max_delay_hours,
       count(*) AS total_rows
FROM r GROUP BY day HAVING count(*) FILTER (WHERE delay > 86400000000) > 0
