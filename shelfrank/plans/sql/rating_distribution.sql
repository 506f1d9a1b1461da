-- Rows per valid rating value, and their share.
WITH valid AS (
    SELECT user_id, isbn, TRY_CAST(trim(rating, ' ') AS BIGINT) AS rating, rated_at, received_at
    FROM book_ratings
    WHERE regexp_full_match(trim(rating, ' '), '-?[0-9]{1,18}')
)
SELECT rating, count(*) AS num_rows, count(*) / sum(count(*)) OVER () AS share
FROM valid GROUP BY rating
