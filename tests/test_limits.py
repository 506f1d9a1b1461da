"""Large ratings, stored state across sessions, and singular values of long item axes."""

import datetime as dt
import os
import subprocess
import sys

import numpy as np
import pytest
from shelfrank.operators.blocks import item_axis, user_blocks
from shelfrank.operators.svd import leading_triplets
from shelfrank.operators.validation import valid_ratings

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
DRAW = """
import sys
from shelfrank.plans.modeling import stored_rank
from shelfrank.session import build_session
spark = build_session("local[1]", extra={"spark.checkpoint.dir": sys.argv[1]})
print("rank", stored_rank(spark, "book", 10**12))
"""


def test_rank_is_found_by_the_next_session(tmp_path):
    drawn = [subprocess.run([sys.executable, "-c", DRAW, str(tmp_path)], cwd=ROOT, text=True,
                            capture_output=True, check=True, timeout=120).stdout.split()[-1]
             for _ in range(2)]
    assert drawn[0] == drawn[1]


def test_approximate_singular_values_of_a_long_axis(spark):
    rng = np.random.default_rng(3)
    values = np.round(rng.random((600, 40)) * 5 + 1) * (rng.random((600, 40)) < 0.3)
    rows = [(f"item{i:03d}", int(u), float(values[i, u])) for i, u in np.argwhere(values)]
    cells = spark.createDataFrame(rows, "item string, user_id long, value double")
    axis = item_axis(spark, cells, 15)
    found = leading_triplets(spark, user_blocks(cells, axis, 2).persist(), axis, 40, 5, tol=0.01)
    exact = np.linalg.svd(values, compute_uv=False)[:5]
    assert np.abs(found.sigma / exact - 1).max() < 0.01
    with pytest.raises(RuntimeError, match="residual"):
        leading_triplets(spark, user_blocks(cells, axis, 2), axis, 40, 5, max_passes=1)
