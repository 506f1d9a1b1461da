-- Matrix size for a grid of activity and frequency thresholds, both modes.
WITH valid AS (
    SELECT user_id, isbn, TRY_CAST(trim(rating, ' ') AS BIGINT) AS rating, rated_at, received_at
    FROM book_ratings
    WHERE regexp_full_match(trim(rating, ' '), '-?[0-9]{1,18}')
),
joined AS (
    SELECT v.user_id, v.isbn, v.rating, v.rated_at, c.title, c.author, c.publisher, c.catalog_pos
    FROM valid v JOIN book_catalog c ON v.isbn IS NOT DISTINCT FROM c.isbn
),
grid AS (
    SELECT mu, mi FROM (VALUES (50), (100), (250), (500)) u(mu), (VALUES (10), (20), (50), (100)) i(mi)
),
sweep_book AS (
    SELECT 'book' AS mode, g.mu AS min_user_ratings, g.mi AS min_item_ratings,
           count(DISTINCT c.item) AS m, count(DISTINCT c.user_id) AS n, count(c.item) AS cells
    FROM grid g LEFT JOIN (
        SELECT g2.mu, g2.mi, r.item, r.user_id
        FROM grid g2
        JOIN (SELECT j.user_id, j.title AS item, a.n_user FROM joined j
              JOIN (SELECT user_id, count(*) AS n_user FROM joined GROUP BY user_id) a USING (user_id)) r
          ON r.n_user > g2.mu
        WHERE r.item IS NOT NULL AND r.item IN (
            SELECT j2.title FROM joined j2
            JOIN (SELECT user_id, count(*) AS n_user FROM joined GROUP BY user_id) a2 USING (user_id)
            WHERE a2.n_user > g2.mu AND j2.title IS NOT NULL
            GROUP BY j2.title HAVING count(*) >= g2.mi)
        GROUP BY g2.mu, g2.mi, r.item, r.user_id
    ) c ON c.mu = g.mu AND c.mi = g.mi
    GROUP BY g.mu, g.mi
),
sweep_author AS (
    SELECT 'author' AS mode, g.mu AS min_user_ratings, g.mi AS min_item_ratings,
           count(DISTINCT c.item) AS m, count(DISTINCT c.user_id) AS n, count(c.item) AS cells
    FROM grid g LEFT JOIN (
        SELECT g2.mu, g2.mi, r.item, r.user_id
        FROM grid g2
        JOIN (SELECT j.user_id, j.author AS item, a.n_user FROM joined j
              JOIN (SELECT user_id, count(*) AS n_user FROM joined GROUP BY user_id) a USING (user_id)) r
          ON r.n_user > g2.mu
        WHERE r.item IS NOT NULL AND r.item IN (
            SELECT j2.author FROM joined j2
            JOIN (SELECT user_id, count(*) AS n_user FROM joined GROUP BY user_id) a2 USING (user_id)
            WHERE a2.n_user > g2.mu AND j2.author IS NOT NULL
            GROUP BY j2.author HAVING count(*) >= g2.mi)
        GROUP BY g2.mu, g2.mi, r.item, r.user_id
    ) c ON c.mu = g.mu AND c.mi = g.mi
    GROUP BY g.mu, g.mi
)
SELECT mode, CAST(min_user_ratings AS INTEGER) AS min_user_ratings,
       CAST(min_item_ratings AS INTEGER) AS min_item_ratings, m, n, cells
FROM (SELECT * FROM sweep_book UNION ALL SELECT * FROM sweep_author)
