-- Seeded uniform starting factors (rank 15, seed 42) of the book matrix.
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
bounds AS (SELECT min(value) FILTER (WHERE value > 0) AS low, max(value) FILTER (WHERE value > 0) AS high FROM cells),
ks AS (SELECT range AS k FROM range(15)),
ids AS (SELECT DISTINCT 'W' AS side, item AS id FROM cells
        UNION ALL SELECT DISTINCT 'H', CAST(user_id AS VARCHAR) FROM cells)
SELECT ids.side, ids.id, CAST(ks.k AS INTEGER) AS k,
       b.low + (b.high - b.low) * (CAST(('0x' || substr(md5('42|' || ids.side || '|' || ks.k || '|' || ids.id), 1, 13)) AS BIGINT) / 4503599627370496.0) AS value
FROM ids CROSS JOIN ks CROSS JOIN bounds b
