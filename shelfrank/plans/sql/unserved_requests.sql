-- Valid requests that cannot be served, with the first reason.
WITH checked AS (
    SELECT *, CASE
        WHEN mode IS NULL OR mode NOT IN ('book', 'author') THEN 'bad_mode'
        WHEN init IS NOT NULL AND init NOT IN ('nndsvd', 'random') THEN 'bad_init'
        WHEN rank IS NOT NULL AND rank < 1 THEN 'bad_rank'
        WHEN top_n IS NOT NULL AND top_n < 1 THEN 'bad_top_n'
    END AS reason
    FROM (SELECT DISTINCT * FROM rec_requests)
),
requests AS (
    SELECT request_id, user_id, mode, CAST(coalesce(rank, 15) AS INTEGER) AS rank
    FROM checked WHERE reason IS NULL
),
m_book AS (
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
cells_inner AS (
    SELECT title AS item, user_id, avg(rating)::DOUBLE AS value
    FROM active_rows WHERE title IN (SELECT item FROM frequent)
    GROUP BY title, user_id
)
    SELECT * FROM cells_inner
),
m_author AS (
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
cells_inner AS (
    SELECT author AS item, user_id, avg(rating)::DOUBLE AS value
    FROM active_rows WHERE author IN (SELECT item FROM frequent)
    GROUP BY author, user_id
)
    SELECT * FROM cells_inner
),
shapes AS (
    SELECT 'book' AS mode, count(DISTINCT item) AS m, count(DISTINCT user_id) AS n FROM m_book
    UNION ALL SELECT 'author', count(DISTINCT item), count(DISTINCT user_id) FROM m_author
),
users AS (
    SELECT 'book' AS mode, user_id, count(*) FILTER (WHERE value <> 0) AS rated FROM m_book GROUP BY user_id
    UNION ALL SELECT 'author', user_id, count(*) FILTER (WHERE value <> 0) FROM m_author GROUP BY user_id
),
reasons AS (
    SELECT q.request_id, q.user_id, q.mode, CASE
        WHEN u.user_id IS NULL THEN 'user_not_in_matrix'
        WHEN q.rank > least(s.m, s.n) THEN 'rank_too_large'
        WHEN u.rated >= s.m THEN 'no_candidates'
    END AS reason
    FROM requests q JOIN shapes s ON s.mode = q.mode
    LEFT JOIN users u ON u.mode = q.mode AND u.user_id = q.user_id
)
SELECT request_id, user_id, mode, reason FROM reasons WHERE reason IS NOT NULL
