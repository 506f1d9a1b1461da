-- Shape, value range and automatic-rank bound of the author matrix.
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
    SELECT author AS item FROM active_rows WHERE author IS NOT NULL
    GROUP BY author HAVING count(*) >= 50
),
cells AS (
    SELECT author AS item, user_id, avg(rating)::DOUBLE AS value
    FROM active_rows WHERE author IN (SELECT item FROM frequent)
    GROUP BY author, user_id
),
shape AS (
    SELECT count(DISTINCT item) AS m, count(DISTINCT user_id) AS n, count(*) AS cells,
           count(*) FILTER (WHERE value = 0) AS zero_cells,
           min(value) FILTER (WHERE value > 0) AS low, max(value) FILTER (WHERE value > 0) AS high
    FROM cells
)
SELECT m, n, cells, zero_cells, low, high,
       CASE WHEN m + n > 0 THEN (m * n - 1) // (m + n) ELSE 0 END AS max_rank
FROM shape
