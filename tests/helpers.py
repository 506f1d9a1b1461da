"""Shared helpers of the tests: frames built from rows, and comparisons."""

import duckdb
import numpy as np
import pandas as pd

TABLES = ["book_ratings", "book_catalog", "readers", "rec_requests"]


def duck(data_dir: str):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    return con


def _text(v):
    if v is None or (not isinstance(v, (list, tuple, np.ndarray)) and pd.isna(v)):
        return None
    if isinstance(v, (float, np.floating)):
        return str(int(v)) if float(v).is_integer() else repr(round(float(v), 6))
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return str(pd.Timestamp(v).value // 1000)
    return str(v)


def normalized(df: pd.DataFrame) -> pd.DataFrame:
    """Rows as comparable texts: rounded floats, integral floats as integers,
    times as UTC microseconds, nulls as None, in sorted order."""
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime"):
            df[c] = (pd.to_datetime(df[c], utc=True).dt.tz_localize(None)
                     .astype("datetime64[us]").astype("int64").astype(str))
        else:
            df[c] = [_text(v) for v in df[c].astype(object)]
    return df.sort_values(list(df.columns), na_position="first").reset_index(drop=True)


def same_rows(got: pd.DataFrame, want: pd.DataFrame) -> bool:
    if list(got.columns) != list(want.columns) or len(got) != len(want):
        return False
    a, b = normalized(got), normalized(want)
    return bool((a.fillna("<null>").values == b.fillna("<null>").values).all())


def dense(cells: pd.DataFrame):
    items = sorted(cells["item"].unique())
    users = sorted(cells["user_id"].unique())
    ii = {x: i for i, x in enumerate(items)}
    uu = {x: i for i, x in enumerate(users)}
    V = np.zeros((len(items), len(users)))
    V[cells["item"].map(ii).values, cells["user_id"].map(uu).values] = cells["value"].values
    return V, items, users


def gradient_step(matrix, left, right):
    """One multiplicative update of ``right``, written as the gradient step it stands
    for: each entry moves against its gradient at the rate entry / denominator."""
    pull = left.T @ matrix
    push = left.T @ left @ right + 1e-9
    return right - right / push * (push - pull)


def numpy_fit(V, W, H, steps, tol=1e-4):
    """Factors after some steps, with (movement, squared error) of each step."""
    trace = []
    while len(trace) < steps and (not trace or trace[-1][0] >= tol):
        before = W, H
        H = gradient_step(V, W, H)
        W = gradient_step(V.T, H.T, W.T).T
        moved = sum(np.sqrt(np.square(a - b).sum()) for a, b in zip(before, (W, H), strict=True))
        trace.append((moved, float(np.square(V - W @ H).sum())))
    return W, H, trace
