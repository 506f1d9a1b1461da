-- ISBNs listed more than once in the catalog.
SELECT isbn, count(*) AS listings, count(DISTINCT title) AS distinct_titles, min(catalog_pos) AS first_pos
FROM book_catalog WHERE isbn IS NOT NULL GROUP BY isbn HAVING count(*) >= 2
