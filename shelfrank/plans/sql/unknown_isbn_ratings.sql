-- Valid ratings whose ISBN matches no listing, per ISBN.
WITH valid AS (
    SELECT user_id, isbn, TRY_CAST(trim(rating, ' ') AS BIGINT) AS rating, rated_at, received_at
    FROM book_ratings
    WHERE regexp_full_match(trim(rating, ' '), '-?[0-9]{1,18}')
)
SELECT v.isbn, count(*) AS num_rating, count(DISTINCT v.user_id) AS num_users
FROM valid v
WHERE NOT EXISTS (SELECT 1 FROM book_catalog c WHERE c.isbn IS NOT DISTINCT FROM v.isbn)
GROUP BY v.isbn
