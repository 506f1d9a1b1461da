from pyspark.sql import functions as F

from shelfrank.operators import validation as val


def test_rating_texts(spark):
    # Made-up rating texts covering the accepted and rejected forms.
    texts = [("8", 8), ("08", 8), (" 8", 8), ("10 ", 10), ("-1", -1), ("0", 0),
             ("7.5", None), ("x", None), ("8/10", None), ("", None), (None, None),
             ("５", None), ("8\n", None), ("\t8", None), ("1234567890123456789", None),
             ("123456789012345678", 123456789012345678)]
    raw = spark.createDataFrame(
        [(1, "i", t, None, None) for t, _ in texts],
        "user_id long, isbn string, rating string, rated_at timestamp, received_at timestamp")
    valid, bad = val.split_ratings(raw)
    got = sorted(r.rating for r in valid.collect())
    want = sorted(v for _, v in texts if v is not None)
    assert got == want
    reasons = {r.rating: r.reason for r in bad.collect()}
    assert reasons[""] == "missing" and reasons[None] == "missing"
    assert reasons["7.5"] == "not_integer" and reasons["５"] == "not_integer"
    assert valid.count() + bad.count() == raw.count()


def test_requests(spark):
    # Made-up requests: repeated deliveries, defaults and each kind of bad field.
    rows = [(1, 10, "book", None, None, None), (1, 10, "book", None, None, None),
            (2, 11, "author", "random", 20, 5), (3, 12, "Book", None, None, None),
            (4, 13, "book", "svd", None, None), (5, 14, "author", None, 0, None),
            (6, 15, "book", None, 5, -1), (7, 16, None, None, None, None),
            (8, 17, " book", "NNDSVD", None, None)]
    frame = spark.createDataFrame(rows, "request_id long, user_id long, mode string, "
                                        "init string, rank int, top_n int").withColumn(
        "requested_at", F.current_timestamp())
    good = {r.request_id: r for r in val.valid_requests(frame).collect()}
    assert sorted(good) == [1, 2]
    assert (good[1].init, good[1].rank, good[1].top_n) == ("nndsvd", 15, 10)
    bad = {r.request_id: r.reason for r in val.quarantined_requests(frame).collect()}
    assert bad == {3: "bad_mode", 4: "bad_init", 5: "bad_rank", 6: "bad_top_n",
                   7: "bad_mode", 8: "bad_mode"}
