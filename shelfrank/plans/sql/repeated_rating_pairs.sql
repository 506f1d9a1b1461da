-- (user, ISBN) pairs with two or more valid ratings.
WITH valid AS (
    SELECT user_id, isbn, TRY_CAST(trim(rating, ' ') AS BIGINT) AS rating, rated_at, received_at
    FROM book_ratings
    WHERE regexp_full_match(trim(rating, ' '), '-?[0-9]{1,18}')
)
SELECT user_id, isbn, count(*) AS num_rows, count(DISTINCT rating) AS num_values,
       avg(rating)::DOUBLE AS mean_value, arg_max(rating, (rated_at, rating)) AS last_value
FROM valid GROUP BY user_id, isbn HAVING count(*) >= 2
