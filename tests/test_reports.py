"""Similar items, reader segments, approximate readers and fit settings on small made-up rows."""

import datetime as dt

import numpy as np
import pytest
from shelfrank.plans import preparation
from shelfrank.sources.tables import CATALOG, CATALOG_SCHEMA, RATINGS, RATINGS_SCHEMA, table_path


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up tables: 12 readers rate most of 8 books; T0 has two ISBNs."""
    path, now = str(tmp_path_factory.mktemp("tables")), dt.datetime(2024, 1, 1)
    rows = [(u, str(b), str((3 * u + 5 * b) % 9 + 1), now, now)
            for u in range(12) for b in range(9) if (u + b) % 4 and (u < 8 or b < 5)]
    spark.createDataFrame(rows, RATINGS_SCHEMA).write.parquet(table_path(path, RATINGS))
    spark.createDataFrame([(str(b), f"T{b % 8}", "A", 2000, "P", "", b) for b in range(9)],
                          CATALOG_SCHEMA).write.parquet(table_path(path, CATALOG))
    return path, {(r[0], f"T{int(r[1]) % 8}") for r in rows}


def test_readers_of_a_title_count_once(spark, folder):
    path, pairs = folder
    found = {r["item"]: r["approx_users"] for r in
             preparation.approx_title_raters(spark, path).collect()}
    assert found == {f"T{b}": len({u for u, t in pairs if t == f"T{b}"}) for b in range(8)}
