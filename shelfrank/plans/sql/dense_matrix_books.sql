-- Every (item, user) pair of the book matrix's axes, 0 where no cell.
WITH valid AS (
    SELECT user_id, isbn, TRY_CAST(trim(rating, ' ') AS BIGINT) AS rating, rated_at, received_at
    FROM book_ratings
    WHERE regexp_full_match(trim(rating, ' '), '-?[0-9]{1,18}')
),
joined AS (
    SELECT v.user_id, v.isbn, v.rating, v.rated_at, c.title, c.author, c.publisher, c.catalog_pos
    FROM valid v JOIN book_catalog c ON v.isbn IS NOT DISTINCT FROM c.isbn
),
activity AS (
    SELECT user_id FROM joined GROUP BY user_id HAVING count(*) > 250
),
active_rows AS (
    SELECT * FROM joined WHERE user_id IN (SELECT user_id FROM activity)
),
frequent AS (
    SELECT title AS item FROM active_rows WHERE title IS NOT NULL
    GROUP BY title HAVING count(*) >= 50
),
cells AS (
    SELECT title AS item, user_id, avg(rating)::DOUBLE AS value
    FROM active_rows WHERE title IN (SELECT item FROM frequent)
    GROUP BY title, user_id
),
items AS (SELECT DISTINCT item FROM cells),
users AS (SELECT DISTINCT user_id FROM cells)
SELECT i.item, u.user_id, coalesce(c.value, 0.0) AS value
FROM items i CROSS JOIN users u LEFT JOIN cells c ON c.item = i.item AND c.user_id = u.user_id
