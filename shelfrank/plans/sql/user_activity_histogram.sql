-- Users per number of joined rows, and users with more.
WITH valid AS (
    SELECT user_id, isbn, TRY_CAST(trim(rating, ' ') AS BIGINT) AS rating, rated_at, received_at
    FROM book_ratings
    WHERE regexp_full_match(trim(rating, ' '), '-?[0-9]{1,18}')
),
joined AS (
    SELECT v.user_id, v.isbn, v.rating, v.rated_at, c.title, c.author, c.publisher, c.catalog_pos
    FROM valid v JOIN book_catalog c ON v.isbn IS NOT DISTINCT FROM c.isbn
),
activity AS (SELECT user_id, count(*) AS n FROM joined GROUP BY user_id),
hist AS (SELECT n AS num_rating, count(*) AS num_users FROM activity GROUP BY n)
SELECT num_rating, num_users,
       CAST(coalesce(sum(num_users) OVER (ORDER BY num_rating DESC
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS users_above
FROM hist
