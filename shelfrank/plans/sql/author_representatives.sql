-- The first catalog listing (smallest catalog_pos) of each author, nulls kept.
SELECT item, isbn, title, author, publisher, catalog_pos FROM (
    SELECT author AS item, isbn, title, author, publisher, catalog_pos,
           row_number() OVER (PARTITION BY author ORDER BY catalog_pos) AS rn
    FROM book_catalog WHERE author IS NOT NULL
) WHERE rn = 1
