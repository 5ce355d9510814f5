"""Operators checked against brute-force NumPy/pandas versions on small built inputs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from demandcast.operators import outliers
from demandcast.operators.positions import exact_quantiles, with_positions


def test_positions_are_exact_across_partitions(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"a": rng.integers(0, 5, 500), "b": rng.permutation(500)})
    df = spark.createDataFrame(pdf).repartition(7)
    got = with_positions(df, ["a", "b"], num_partitions=5).toPandas().sort_values(["a", "b"])
    assert got["pos"].tolist() == list(range(500))
    keyed = with_positions(df, ["b"], keys=["a"], num_partitions=3).toPandas()
    for _, g in keyed.groupby("a"):
        assert g.sort_values("b")["pos"].tolist() == list(range(len(g)))


def _brute_row_lags(pdf, keys, order, value, lags):
    out = pdf.sort_values(keys + order, na_position="first").copy()
    has_key = out[keys].notna().all(axis=1)
    for k in lags:
        shifted = out.groupby(keys, dropna=False)[value].shift(k).fillna(0.0)
        out[f"lag_{k}"] = np.where(has_key, shifted, 0.0)
    return out


@pytest.mark.parametrize("parts", [3, 40])
def test_row_lags_match_group_shift(spark, parts):
    from demandcast.operators.lags import row_lags

    rng = np.random.default_rng(5)
    n = 400
    # One hot group holds most rows; NULL keys and NULL values are mixed in.
    pdf = pd.DataFrame({"g": np.where(rng.random(n) < 0.6, 0, rng.integers(1, 30, n)).astype(float),
                        "o": rng.permutation(n), "v": rng.integers(0, 9, n).astype(float)})
    pdf.loc[::23, "g"] = np.nan
    pdf.loc[::11, "v"] = np.nan
    df = spark.createDataFrame(pdf).repartition(5)
    got = (row_lags(df, ["g"], ["o"], "v", "lag", [1, 2, 3], num_partitions=parts)
           .toPandas().sort_values("o").reset_index(drop=True))
    want = _brute_row_lags(pdf, ["g"], ["o"], "v", [1, 2, 3]).sort_values("o").reset_index(drop=True)
    assert len(got) == n
    for k in (1, 2, 3):
        assert got[f"lag_{k}"].tolist() == want[f"lag_{k}"].tolist()


def test_exact_quantiles_interpolate_like_numpy(spark):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame({"k": rng.integers(0, 3, 301), "x": rng.integers(-50, 50, 301).astype(float)})
    pdf.loc[::17, "x"] = np.nan
    df = spark.createDataFrame(pdf).repartition(4)
    got = exact_quantiles(df, "x", {"q1": 0.25, "med": 0.5, "q3": 0.75}, keys=["k"]).toPandas()
    for _, row in got.iterrows():
        xs = pdf.loc[pdf.k == row.k, "x"].dropna()
        assert row.n == len(xs)
        assert row.q1 == pytest.approx(np.percentile(xs, 25))
        assert row.med == pytest.approx(np.percentile(xs, 50))
        assert row.q3 == pytest.approx(np.percentile(xs, 75))
    small = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "x double")
    r = exact_quantiles(small, "x", {"q1": 0.25, "med": 0.5, "q3": 0.75}).first()
    assert (r.q1, r.med, r.q3) == (1.75, 3.0, 5.5)


# Forty 1s, ten 2s, five 3s and a few extreme values.
OUTLIER_VALUES = [1.0] * 40 + [2.0] * 10 + [3.0] * 5 + [-1.0, 0.0, 8.0, 25.0, 40.0, 52.0, 100.0]
OUTLIER_EXPECTED = {
    "sigma": (-40.098741, 49.743903, {52.0, 100.0}),
    "iqr": (-0.5, 3.5, {-1.0, 8.0, 25.0, 40.0, 52.0, 100.0}),
    "mean_deviation": (-24.000182, 33.645343, {40.0, 52.0, 100.0}),
    "excluding_ones": (-56.929241, 80.474696, {100.0}),
    "median_centred": (-48.127973, 50.127973, {52.0, 100.0}),
}


@pytest.mark.parametrize("rule", sorted(OUTLIER_EXPECTED))
def test_outlier_rules_worked_example(spark, rule):
    df = spark.createDataFrame([(v,) for v in OUTLIER_VALUES], "x double").repartition(3)
    b = outliers.bounds(df, "x", rule).first()
    lo, hi, removed = OUTLIER_EXPECTED[rule]
    assert b.lower == pytest.approx(lo, abs=1e-6) and b.upper == pytest.approx(hi, abs=1e-6)
    kept = [r.x for r in outliers.trim(df, "x", rule).collect()]
    assert sorted(set(OUTLIER_VALUES) - set(kept)) == sorted(removed)


def test_outlier_rules_on_all_ones_keep_nothing(spark):
    df = spark.createDataFrame([(1.0,)] * 5, "x double")
    assert outliers.trim(df, "x", "excluding_ones").count() == 0
    assert outliers.trim(df, "x", "median_centred").count() == 0


def _moments_frame(spark, n=400, d=3, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, d)) * [1, 10, 100]
    y = 2 + x @ np.array([0.5, -0.2, 0.01]) + rng.normal(size=n)
    pdf = pd.DataFrame(x, columns=[f"x{i}" for i in range(d)])
    pdf["y"], pdf["pos"] = y, np.arange(n)
    return spark.createDataFrame(pdf).repartition(5), x, y


def _brute_knn(qx, rx, ry, rpos, k, p, weights):
    out = []
    for q in qx:
        d = (np.abs(rx - q) ** p).sum(axis=1) ** (1.0 / p)
        order = sorted(range(len(rx)), key=lambda i: (d[i], rpos[i]))[:k]
        dd, yy = d[order], ry[order]
        if weights == "uniform":
            out.append(yy.mean())
        elif (dd == 0).any():
            out.append(yy[dd == 0].mean())
        else:
            out.append((yy / dd).sum() / (1 / dd).sum())
    return np.array(out)
