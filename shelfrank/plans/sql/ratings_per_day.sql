-- Per UTC day of rating: all rows, valid rows and valid zeros.
SELECT CAST(rated_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS num_rows,
       count(*) FILTER (WHERE regexp_full_match(trim(rating, ' '), '-?[0-9]{1,18}')) AS num_valid,
       count(*) FILTER (WHERE regexp_full_match(trim(rating, ' '), '-?[0-9]{1,18}')
                        AND TRY_CAST(trim(rating, ' ') AS BIGINT) = 0) AS num_zero
FROM book_ratings GROUP BY 1
