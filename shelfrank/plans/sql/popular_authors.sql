-- The 100 best-rated authors with at least 300 joined rows.
WITH valid AS (
    SELECT user_id, isbn, TRY_CAST(trim(rating, ' ') AS BIGINT) AS rating, rated_at, received_at
    FROM book_ratings
    WHERE regexp_full_match(trim(rating, ' '), '-?[0-9]{1,18}')
),
joined AS (
    SELECT v.user_id, v.isbn, v.rating, v.rated_at, c.title, c.author, c.publisher, c.catalog_pos
    FROM valid v JOIN book_catalog c ON v.isbn IS NOT DISTINCT FROM c.isbn
),
stats AS (
    SELECT author AS item, count(*) AS num_rating, avg(rating)::DOUBLE AS avg_rating
    FROM joined WHERE author IS NOT NULL GROUP BY author
),
ranked AS (
    SELECT item, num_rating, avg_rating,
           row_number() OVER (ORDER BY avg_rating DESC, item ASC) AS position
    FROM stats WHERE num_rating >= 300
),
firsts AS (
    SELECT item, isbn, title, author, publisher FROM (
        SELECT author AS item, isbn, title, author, publisher,
               row_number() OVER (PARTITION BY author ORDER BY catalog_pos) AS rn
        FROM book_catalog WHERE author IS NOT NULL
    ) WHERE rn = 1
)
SELECT CAST(r.position AS INTEGER) AS position, f.isbn, f.title, f.author, f.publisher,
       r.num_rating, r.avg_rating
FROM ranked r JOIN firsts f ON r.item = f.item
WHERE r.position <= 100
ORDER BY r.position
