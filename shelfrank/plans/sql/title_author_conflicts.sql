-- Titles listed under two or more distinct authors.
SELECT title, count(DISTINCT author) AS num_authors, count(*) AS num_listings
FROM book_catalog WHERE title IS NOT NULL AND author IS NOT NULL
GROUP BY title HAVING count(DISTINCT author) >= 2
