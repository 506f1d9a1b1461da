-- The first catalog listing (smallest catalog_pos) of each title, nulls kept.
SELECT item, isbn, title, author, publisher, catalog_pos FROM (
    SELECT title AS item, isbn, title, author, publisher, catalog_pos,
           row_number() OVER (PARTITION BY title ORDER BY catalog_pos) AS rn
    FROM book_catalog WHERE title IS NOT NULL
) WHERE rn = 1
