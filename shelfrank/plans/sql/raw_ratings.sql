-- The ratings feed as it is.
SELECT user_id, isbn, rating, rated_at, received_at FROM book_ratings
