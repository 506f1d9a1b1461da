"""Reference SQL (DuckDB dialect) stating exactly what several jobs return.

Each file computes one result over views named after the tables
(book_ratings, book_catalog, readers, rec_requests). The tests run a job and
the matching file over the same tables and compare the rows. Results that
depend on floating-point iteration, sampling or sketches have no file.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).resolve().parent

# Job name -> reference SQL file (without the .sql suffix).
JOB_SQL = {
    "rating_validate": "valid_ratings",
    "ratings_stream_ingest": "valid_ratings",
    "rating_quarantine": "quarantined_ratings",
    "ratings_with_catalog": "ratings_with_catalog",
    "interactions_books": "interactions_books",
    "interactions_authors": "interactions_authors",
    "title_stats": "title_stats",
    "title_stats_streaming": "title_stats",
    "author_stats": "author_stats",
    "author_stats_streaming": "author_stats",
    "user_rating_stats": "user_rating_stats",
    "user_activity_histogram": "user_activity_histogram",
    "active_users": "active_users",
    "active_users_streaming": "active_users",
    "frequent_titles": "frequent_titles",
    "frequent_authors": "frequent_authors",
    "rating_matrix_books": "rating_matrix_books",
    "rating_matrix_streaming": "rating_matrix_books",
    "rating_matrix_authors": "rating_matrix_authors",
    "rated_pairs_books": "rated_pairs_books",
    "zero_only_items_books": "zero_only_items_books",
    "matrix_profile_books": "matrix_profile_books",
    "matrix_profile_authors": "matrix_profile_authors",
    "matrix_size_sweep": "matrix_size_sweep",
    "dense_matrix_books": "dense_matrix_books",
    "title_representatives": "title_representatives",
    "author_representatives": "author_representatives",
    "popular_books": "popular_books",
    "popular_list_write": "popular_books",
    "popular_books_streaming": "popular_books",
    "popular_authors": "popular_authors",
    "unknown_isbn_ratings": "unknown_isbn_ratings",
    "duplicate_isbns": "duplicate_isbns",
    "title_author_conflicts": "title_author_conflicts",
    "catalog_null_profile": "catalog_null_profile",
    "repeated_rating_pairs": "repeated_rating_pairs",
    "rating_distribution": "rating_distribution",
    "late_ratings": "late_ratings",
    "ratings_exact_resends": "ratings_exact_resends",
    "rating_users_without_profile": "rating_users_without_profile",
    "ratings_per_day_streaming": "ratings_per_day",
    "random_init_books": "random_init_books",
}


def reference_sql(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def oracle_queries() -> dict[str, str]:
    """Job name -> reference SQL text, for every job that has one."""
    return {job: reference_sql(stem) for job, stem in JOB_SQL.items()}
