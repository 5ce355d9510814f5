"""Compare a Spark result with rows from DuckDB or a hand-built expectation."""

from __future__ import annotations

import datetime
import math

import pandas as pd


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, datetime.date):
        return v.strftime("%Y-%m-%d 00:00:00.000000")
    if hasattr(v, "item"):
        v = v.item()
    return v


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, *, rel: float = 1e-9,
                        abs_tol: float = 1e-9, columns: list[str] | None = None) -> None:
    """Same multiset of rows, floats compared with tolerance."""
    columns = columns or list(expected.columns)
    assert list(actual.columns[: len(columns)]) == columns or set(columns) <= set(actual.columns), \
        f"columns differ: {list(actual.columns)} vs {columns}"
    a = actual[columns].copy()
    e = expected[columns].copy()
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    key = [c for c in columns if not pd.api.types.is_float_dtype(e[c]) and not pd.api.types.is_float_dtype(a[c])]
    sort_cols = key + [c for c in columns if c not in key]

    def sort_text(v):
        v = _norm(v)
        if isinstance(v, float):
            return "%.6e" % v
        return repr(v)

    def prep(df):
        df = df.astype(object).map(_norm)
        return df.sort_values(sort_cols, key=lambda s: s.map(sort_text), kind="mergesort").reset_index(drop=True)

    a, e = prep(a), prep(e)
    for i in range(len(e)):
        for c in columns:
            x, y = _norm(a.at[i, c]), _norm(e.at[i, c])
            if x is None or y is None:
                assert x is None and y is None, f"row {i} col {c}: {x!r} vs {y!r}"
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), \
                    f"row {i} col {c}: {x!r} vs {y!r}"
            else:
                assert x == y, f"row {i} col {c}: {x!r} vs {y!r}"
