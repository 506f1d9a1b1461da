-- Users in the ratings feed without a reader profile.
SELECT user_id, count(*) AS num_rows, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM book_ratings
WHERE user_id NOT IN (SELECT user_id FROM readers)
GROUP BY user_id
