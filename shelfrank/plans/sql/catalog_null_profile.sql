-- Nulls and distinct non-null values per catalog column.
SELECT 'isbn' AS column_name, count(*) FILTER (WHERE isbn IS NULL) AS nulls, count(DISTINCT isbn) AS distinct_values, count(*) AS rows FROM book_catalog
UNION ALL
SELECT 'title' AS column_name, count(*) FILTER (WHERE title IS NULL) AS nulls, count(DISTINCT title) AS distinct_values, count(*) AS rows FROM book_catalog
UNION ALL
SELECT 'author' AS column_name, count(*) FILTER (WHERE author IS NULL) AS nulls, count(DISTINCT author) AS distinct_values, count(*) AS rows FROM book_catalog
UNION ALL
SELECT 'year_published' AS column_name, count(*) FILTER (WHERE year_published IS NULL) AS nulls, count(DISTINCT year_published) AS distinct_values, count(*) AS rows FROM book_catalog
UNION ALL
SELECT 'publisher' AS column_name, count(*) FILTER (WHERE publisher IS NULL) AS nulls, count(DISTINCT publisher) AS distinct_values, count(*) AS rows FROM book_catalog
UNION ALL
SELECT 'image_url' AS column_name, count(*) FILTER (WHERE image_url IS NULL) AS nulls, count(DISTINCT image_url) AS distinct_values, count(*) AS rows FROM book_catalog
UNION ALL
SELECT 'catalog_pos' AS column_name, count(*) FILTER (WHERE catalog_pos IS NULL) AS nulls, count(DISTINCT catalog_pos) AS distinct_values, count(*) AS rows FROM book_catalog
