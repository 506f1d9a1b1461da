-- Ratings whose text is not an integer, with the reason.
SELECT user_id, isbn, rating, rated_at, received_at,
       CASE WHEN rating IS NULL OR trim(rating, ' ') = '' THEN 'missing' ELSE 'not_integer' END AS reason
FROM book_ratings
WHERE rating IS NULL OR NOT regexp_full_match(trim(rating, ' '), '-?[0-9]{1,18}')
