"""The small hand-derived case: joins, filters, popular lists and matrices."""

import pytest

from shelfrank.operators import catalog as cat
from shelfrank.operators import matrix as mx
from shelfrank.operators import validation as val

# Made-up catalog and ratings: a first edition nobody rated, a repeated title
# under two authors, a null author, a title 'NA' that stays text, an ISBN
# with leading zeros and one unknown ISBN.
BOOKS = [("009", "Alpha", "Ann", None, 0), ("001", "Alpha", "Ann", "P1", 1),
         ("002", "Alpha", "Bob", "P2", 2), ("003", "Beta", "Ann", "P1", 3),
         ("004", "Gamma", None, "P1", 4), ("005", "Delta", "Cem", "P3", 5),
         ("006", None, "Cem", "P3", 6)]
RATINGS = [("1", "001", 8), ("1", "002", 0), ("1", "003", 6), ("1", "004", 0),
           ("2", "001", 10), ("2", "004", 4), ("2", "006", 5),
           ("3", "003", 9), ("3", "005", 7), ("3", "999", 10),
           ("10", "003", 3), ("10", "004", 8), ("10", "005", 2)]


@pytest.fixture(scope="module")
def frames(spark):
    catalog = spark.createDataFrame(
        [(i, t, a, None, p, None, pos) for i, t, a, p, pos in BOOKS],
        "isbn string, title string, author string, year_published int, publisher string, "
        "image_url string, catalog_pos long")
    raw = spark.createDataFrame(
        [(int(u), i, str(r), None, None) for u, i, r in RATINGS],
        "user_id long, isbn string, rating string, rated_at timestamp, received_at timestamp")
    return val.valid_ratings(raw), catalog


def test_join_drops_unknown_isbn(frames):
    valid, catalog = frames
    assert cat.ratings_with_catalog(valid, catalog).count() == 12


def test_active_users_strict(frames):
    valid, catalog = frames
    totals = mx.user_item_totals(valid, catalog, "book")
    assert sorted(r.user_id for r in mx.active_users(totals, 2).collect()) == [1, 2, 10]


def test_rating_matrices(frames):
    valid, catalog = frames
    books = {(r.item, r.user_id): r.value
             for r in mx.rating_cells(valid, catalog, "book", 2, 2).collect()}
    assert books == {("Alpha", 1): 4.0, ("Alpha", 2): 10.0, ("Beta", 1): 6.0, ("Beta", 10): 3.0,
                     ("Gamma", 1): 0.0, ("Gamma", 2): 4.0, ("Gamma", 10): 8.0}
    authors = {(r.item, r.user_id): r.value
               for r in mx.rating_cells(valid, catalog, "author", 2, 2).collect()}
    assert authors == {("Ann", 1): 7.0, ("Ann", 2): 10.0, ("Ann", 10): 3.0,
                       ("Cem", 2): 5.0, ("Cem", 10): 2.0}
    rated = {(r.item, r.user_id) for r in mx.rated_pairs(
        mx.rating_cells(valid, catalog, "book", 2, 2)).collect()}
    assert ("Gamma", 1) not in rated and ("Alpha", 1) in rated


def test_rank_bound(spark):
    for m, n, bound in [(1, 5, 0), (2, 2, 0), (3, 3, 1), (4, 4, 1), (243, 703, 180)]:
        cells = spark.createDataFrame([(f"i{i}", u, 1.0) for i in range(m) for u in range(n)],
                                      "item string, user_id long, value double")
        assert mx.profile(cells).first()["max_rank"] == bound
