-- Groups of identical raw rating rows with two or more copies.
SELECT user_id, isbn, rating, rated_at, received_at, count(*) AS copies
FROM book_ratings GROUP BY user_id, isbn, rating, rated_at, received_at HAVING count(*) >= 2
